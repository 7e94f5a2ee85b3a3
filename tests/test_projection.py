"""Tests for projection pushdown: table group queries read only the required columns and match full scan results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

import snapdock
from snapdock.sources import projection
from tests.helpers import assert_same_rows

SALES_SCHEMA = "id long, customer integer, amount decimal(19,4), memo string, `Rate.Value` double, paid boolean, scan binary"


@pytest.fixture(scope="module")
def tables(spark):
    sales_exprs = (
        "id",
        "int(id % 5) customer",
        "cast(id / 4 AS decimal(19,4)) amount",
        "if(id % 3 = 0, null, 'm') memo",
    )
    return {
        "fin/Sales.2": spark.range(40).selectExpr(
            *sales_exprs, "id / 2 `Rate.Value`", "timestamp(id) sold_at"
        ),
        "Customers": spark.range(7).selectExpr(
            "concat('c', id) name", "int(id) id", "id % 2 = 0 active"
        ),
    }


@pytest.fixture(scope="module")
def options(spark, tables, tmp_path_factory):
    publisher = snapdock.GroupPublisher(spark, str(tmp_path_factory.mktemp("group")))
    for name, df in tables.items():
        publisher.publish(name, df.coalesce(1), required=["id"])
    return publisher.options


@pytest.fixture
def selections(monkeypatch):
    """Record the columns selected by each table's scan."""
    columns_by_table = {}

    def record_scan(spark, options, table, select):
        columns_by_table[table] = list(select)
        return snapdock.snapshot_scan(spark, options, table, select=select)

    monkeypatch.setattr(projection, "snapshot_scan", record_scan)
    return columns_by_table


@pytest.mark.parametrize(
    "query, expected",
    [
        (lambda df: df.groupBy("customer").sum("amount"), "customer amount"),
        (lambda df: df.filter("memo IS NULL").select("id"), "id memo"),
        (
            lambda df: df.selectExpr("count(memo)", "count(scan)", "count(paid)"),
            "memo paid scan",
        ),
        (
            lambda df: df.withColumn("twice", 2 * df.amount).select("`Rate.Value`"),
            "Rate.Value",
        ),
        (lambda df: df.orderBy("amount").limit(3).select("id"), "id amount"),
        (
            lambda df: df.select(
                F.rank().over(Window.partitionBy("paid").orderBy("id"))
            ),
            "id paid",
        ),
        (lambda df: df.select(F.udf(len, "int")("memo")), "memo"),
        (lambda df: df.select("id").union(df.select("customer")), "id customer"),
        (
            lambda df: df.distinct().select("id"),
            "id customer amount memo Rate.Value paid scan",
        ),
        (lambda df: df.groupBy().count(), ""),
    ],
)
def test_find_required_columns_returns_columns_that_affect_result(
    spark, query, expected
):
    required = projection.find_required_columns(
        spark,
        lambda table: query(table("Sales")),
        lambda _: StructType.fromDDL(SALES_SCHEMA),
    )
    assert required == {"Sales": expected.split()}


def test_find_required_columns_handles_wide_schema(spark):
    schema = StructType([StructField(f"c{n}", DateType()) for n in range(300)])
    required = projection.find_required_columns(
        spark,
        lambda table: table("T").filter("c1 < c299").select("c1"),
        lambda _: schema,
    )
    assert required == {"T": ["c1", "c299"]}


def test_sql_with_subqueries_prunes_columns_and_matches_full_scan(
    spark, tables, options, selections
):
    sql = """
        WITH sold AS (SELECT * FROM {fin/Sales.2} WHERE memo IS NOT NULL)
        SELECT '{{' || name || '}}', (SELECT max(`Rate.Value`) FROM sold WHERE customer = c.id) FROM {Customers} c
        WHERE EXISTS (SELECT * FROM sold WHERE customer = c.id)
    """
    expected_df = spark.sql(
        sql.replace("fin/Sales.2", "Sales"),
        Sales=tables["fin/Sales.2"],
        Customers=tables["Customers"],
    )
    assert_same_rows(snapdock.query_group(spark, options, sql), expected_df)
    assert selections == {
        "fin/Sales.2": ["customer", "memo", "Rate.Value"],
        "Customers": ["name", "id"],
    }


def test_count_reads_one_narrow_column(spark, options, selections):
    assert_same_rows(
        snapdock.query_group(spark, options, "SELECT count(*) FROM {Customers}"), [(7,)]
    )
    assert selections == {"Customers": ["id"]}


def test_nondeterministic_query_raises_on_pruned_column(spark, options):
    column_names = iter(["id", "name"])
    with pytest.raises(Exception, match="'name' was not read"):
        snapdock.query_group(
            spark, options, lambda table: table("Customers").select(next(column_names))
        ).collect()


def test_query_that_triggers_spark_action_is_rejected(spark, options):
    with pytest.raises(Exception, match="must not run one"):
        snapdock.query_group(
            spark, options, lambda table: spark.range(table("Customers").count())
        )
