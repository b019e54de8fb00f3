"""Tests that builds shuffle as little text from the snapshot history as possible."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelftrace.load.raw import raw_table
from shelftrace.models import mart
from shelftrace.models.dimension import (
    get_dimension_table,
    product_dimension,
    rebuild_dimension,
)
from shelftrace.models.facts import PRICE_FACT, get_fact_table
from shelftrace.models.staging import build_staging_model
from shelftrace.sources.datasets import read_snapshots
from tests.builders import (
    list_data_files,
    make_df,
    make_incompressible_text,
    make_snapshot,
    values,
)
from tests.costs import measure_shuffle_bytes


def test_copy_skips_shuffle_when_input_is_clustered_by_day(spark, warehouse):
    attributes_df = make_df(spark, [make_snapshot(0, 0)]).drop("product_id")
    snapshots_df = (
        spark.range(40_000, numPartitions=2)
        .toDF("product_id")
        .crossJoin(F.broadcast(attributes_df))
    )
    assert (
        measure_shuffle_bytes(spark, lambda: raw_table(warehouse).copy_in(snapshots_df))
        < 10_000
    )
    footers = [pq.read_metadata(file) for file in list_data_files(warehouse.root)]
    assert [
        (footer.num_rows, footer.row_group(0).column(0).compression)
        for footer in footers
    ] == [(20_000, "ZSTD")] * 2


def test_copy_repartitions_unclustered_input_by_day(spark, warehouse):
    raw_table(warehouse).copy_in(
        make_df(spark, [make_snapshot(n, n % 3) for n in range(90)]).repartition(8)
    )
    assert (
        len(list_data_files(warehouse.root)) == 3
        and raw_table(warehouse).read().count() == 90
    )


def test_dimension_rebuild_does_not_shuffle_text_of_unchanged_snapshots(
    spark, warehouse
):
    rows = [
        make_snapshot(n, day, title=make_incompressible_text(n))
        for day in range(20)
        for n in range(200)
    ]
    assert measure_shuffle_bytes(
        spark, lambda: rebuild_dimension(warehouse, make_df(spark, rows))
    ) < 500 * len(rows)
    assert values(get_dimension_table(warehouse).read(), "product_id") == list(
        range(200)
    )


def test_dimension_rebuild_matches_versions_from_full_history(
    spark, warehouse, awkward_dir, either_way
):
    changes_by_day = {
        3: {"offer_id": 1},
        6: {"brand": "x"},
        7: {"slug": "x"},
        8: {"brand": "x"},
    }
    edge_case_rows = [
        make_snapshot(-77, day, **{"offer_id": 5, **changes_by_day.get(day, {})})
        for day in range(14)
    ]
    history_df = read_snapshots(spark, awkward_dir).unionByName(
        make_df(spark, edge_case_rows)
    )
    rebuild_dimension(warehouse, history_df)
    expected_df = product_dimension(history_df)
    assert values(
        get_dimension_table(warehouse).read(), *expected_df.columns
    ) == values(expected_df, *expected_df.columns)


@pytest.mark.parametrize("days_per_writer", [7, 100])
def test_mart_does_not_shuffle_product_attributes_per_price_row(
    spark, warehouse, configure, monkeypatch, days_per_writer
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(mart, "_MAX_DAYS_PER_WRITER", days_per_writer)
    rows = [make_snapshot(n, day) for day in range(14) for n in range(200)]
    price_table = get_fact_table(warehouse, PRICE_FACT)
    price_table.add(build_staging_model(make_df(spark, rows)))
    current_products_df = make_df(
        spark,
        [make_snapshot(n, 0, title=make_incompressible_text(n)) for n in range(200)],
    )
    assert measure_shuffle_bytes(
        spark, lambda: mart.rebuild_mart(warehouse, price_table, current_products_df)
    ) < 1_000 * len(rows)
    mart_table = mart.get_mart_table(warehouse)
    assert values(mart_table.read(), "product_id", "title") == [
        (n, make_incompressible_text(n)) for n in range(200) for _ in range(14)
    ]
    assert mart_table.partitions() == price_table.partitions()
