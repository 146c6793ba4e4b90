"""Test the physical plan properties that scalability depends on."""

import re

import pytest

from tallyhouse.cli import QUERIES
from tallyhouse.plans.detail import expand_births
from tallyhouse.queries.plain_sql import statement
from tallyhouse.sources.tables import read_table
from tests.support import assert_matches_sql, executed_plan


@pytest.fixture
def plan_of(spark, data_folders):
    return lambda name: executed_plan(QUERIES[name](spark, data_folders["awkward"]))


def test_expand_births_avoids_cross_joins_python_udfs_and_single_partition(
    spark, scratch, data_folders
):
    facts_df = read_table(spark, data_folders["awkward"], "stored_state_facts").filter(
        "report_year >= 1966"
    )
    plan = executed_plan(expand_births(scratch, facts_df).births)
    assert not re.search("NestedLoop|Cartesian|Python|SinglePartition|row_number", plan)


def test_expand_births_shuffles_once_for_any_count_and_pushes_down_year_filter(
    scratch, table
):
    facts_df = table(
        "stored_state_facts", (1966, "AK", 1, "F", 5000), (1967, "AK", 1, "F", 3)
    )
    plan = executed_plan(expand_births(scratch, facts_df).of_year(1966).births)
    post_expansion_plan = plan[: plan.index("Generate")]
    assert post_expansion_plan.count("Exchange") == 1 and not re.search(
        "Join|Union", post_expansion_plan
    )
    assert len(re.findall(r"Filter .*= 1966\).*\n.*FileScan", plan)) == plan.count(
        "FileScan"
    )


@pytest.mark.parametrize(
    "name",
    ["renumber_births", "name_birth_sequence", "detail_id_gaps", "name_rank_history"],
)
def test_ordering_avoids_single_partition(plan_of, name):
    assert "SinglePartition" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["name_rank_history", "spelling_conflicts", "spelling_families"]
)
def test_results_match_sql_when_broadcast_is_disabled(spark, data_folders, name):
    session = spark.newSession()
    data_dir = data_folders["awkward"]
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_sql(QUERIES[name](session, data_dir), statement(name), data_dir)


@pytest.mark.parametrize("name", ["top_names_by_state_decade", "state_signature_names"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("render_log", 0),
        ("name_life_span", 1),
        ("unisex_names", 1),
        ("name_spread", 1),
        ("edition_diff", 1),
        ("births_cube", 2),
    ],
)
def test_query_has_expected_shuffle_count(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange hashpartitioning") == shuffles
