"""Verify that results are unchanged when shuffle output is lost mid-stage, as happens on executor loss."""

import pytest

from tallyhouse.cli import QUERIES
from tallyhouse.queries.plain_sql import statement
from tests.support import assert_matches_sql, losing_shuffle_output


@pytest.mark.parametrize(
    "name",
    [
        "load_birth_detail",
        "partition_birth_detail",
        "renumber_births",
        "name_birth_sequence",
    ],
)
def test_ids_and_rows_are_unchanged_after_shuffle_output_loss(
    spark, data_folders, name
):
    session = spark.newSession()
    folder = data_folders["supplied"]
    session.conf.set("spark.sql.shuffle.partitions", 100)
    with losing_shuffle_output(spark.sparkContext) as interrupted_stages:
        assert_matches_sql(QUERIES[name](session, folder), statement(name), folder)
    assert interrupted_stages
