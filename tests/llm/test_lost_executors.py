"""Results must not change when shuffle output is lost mid-stage or the number of partitions changes."""

import pytest

from tallyhouse.llm import queries
from tests.support import data_dir, losing_shuffle_output, rows_of


@pytest.mark.parametrize(
    "query",
    [
        queries.piece_round_trip,
        queries.personal_data,
        queries.toxicity_scores,
        queries.source_mix,
        queries.quality_verdicts,
        queries.near_duplicate_classes,
        queries.nearest_neighbours,
        queries.deduplicated_lines,
    ],
)
def test_results_unchanged_after_shuffle_loss_with_auto_broadcast_disabled(
    spark, query
):
    session = spark.newSession()
    input_dir = data_dir("sf0.001")
    session.conf.set("spark.sql.shuffle.partitions", 17)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    with losing_shuffle_output(spark.sparkContext) as interrupted:
        recovered_rows = rows_of(query(session, input_dir))
    assert interrupted
    assert recovered_rows == rows_of(query(spark, input_dir))
