"""Reading source tables from Parquet files, a catalog and JDBC."""

from decimal import Decimal
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from parcelspec.sources.schemas import POSTAL_STATEMENT_SCHEMA
from parcelspec.sources.tables import (
    CatalogTables,
    ExternalTable,
    JdbcTables,
    ParquetTables,
    SchemaError,
)
from tests.making import make_df, write_tables

ROW = ("'1", "5/1/2025", "5/2/2025", Decimal("1.25"), 3, 2, 1, 7)


@pytest.fixture
def foreign_statement(spark):
    """Return a postal statement with an external database's column names and types."""
    schema = """`Tracking Number` string, Postmark_Date string, `Transaction_Date (GMT)` string,
        `Weight_(lb)` double, `Package Height` int, `Package Length` int, `Package Width` int, Paid int, Note string"""
    return make_df(spark, schema, [(*ROW[:3], 1.25, *ROW[4:], "unused")])


def test_missing_column_raises_schema_error(spark, tmp_path):
    source = write_tables(tmp_path)
    path = tmp_path / "usps_weekly.parquet"
    pq.write_table(pq.read_table(path).drop_columns("weight_lb"), path)
    with pytest.raises(SchemaError, match="usps_weekly lacks the columns weight_lb"):
        ParquetTables(spark, source).check("usps_monthly", "usps_weekly")


def test_catalog_tables_conform_to_declared_schema(spark, foreign_statement):
    foreign_statement.createOrReplaceTempView("postage")
    df = CatalogTables(
        spark, {"usps_weekly": ExternalTable("postage", {"Paid": "transaction_amount"})}
    )["usps_weekly"]
    assert df.columns == POSTAL_STATEMENT_SCHEMA.names
    assert df.collect() == [ROW]
    with pytest.raises(SchemaError, match="transaction_amount"):
        CatalogTables(spark, {"usps_weekly": ExternalTable("postage")}).check(
            "usps_weekly"
        )


def test_jdbc_read_uses_configured_partition_options(foreign_statement):
    session = Mock()
    mock_options = session.read.format.return_value.options
    mock_options.return_value.load.return_value = foreign_statement
    partition_options = {
        "partitionColumn": "id",
        "lowerBound": "0",
        "upperBound": "99",
        "numPartitions": "4",
    }
    locations = {
        "usps_weekly": ExternalTable(
            "billing.postage", {"Paid": "transaction_amount"}, partition_options
        )
    }
    # The JDBC URL is a dummy value.
    tables = JdbcTables(session, {"url": "jdbc:example://db.invalid"}, locations)
    assert tables["usps_weekly"].collect() == [ROW]
    session.read.format.assert_called_once_with("jdbc")
    expected = {
        "url": "jdbc:example://db.invalid",
        "dbtable": "billing.postage",
        **partition_options,
    }
    assert expected.items() <= mock_options.call_args.kwargs.items()


def test_jdbc_read_derives_bounds_and_requires_partition_column(foreign_statement):
    session, bounds_df = Mock(), Mock()
    session.sparkContext.defaultParallelism, bounds_df.first.return_value = 64, (3, 900)
    mock_options = session.read.format.return_value.options
    mock_options.return_value.load.side_effect = [bounds_df, foreign_statement]
    locations = {
        "usps_weekly": ExternalTable(
            "postage", {"Paid": "transaction_amount"}, {"partitionColumn": "id"}
        )
    }
    tables = JdbcTables(session, {}, locations)
    assert tables["usps_weekly"].collect() == [ROW]
    bounds_opts, read_opts = (call.kwargs for call in mock_options.call_args_list)
    assert (
        bounds_opts["query"] == "SELECT min(id) AS low, max(id) AS high FROM postage"
        and "partitionColumn" not in bounds_opts
    )
    assert {
        "lowerBound": "3",
        "upperBound": "900",
        "numPartitions": "64",
    }.items() <= read_opts.items()
    with pytest.raises(ValueError, match="give usps_monthly a partitionColumn"):
        tables["usps_monthly"]
