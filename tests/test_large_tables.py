"""Tests that the large-table code paths return the same rows and shuffle few of them."""

import json
from collections import Counter
from dataclasses import replace

import pytest

from tests.builders import article, create_data_dir, sale, snapshot, store, till_file
from tests.comparing import assert_same_rows, run_reference_sql, records, collect_tuples
from tillbook.audits import raw_values
from tillbook.catalog import JOBS
from tillbook.chain import REISSUED_MASTERS, Chain
from tillbook.facts.cube import build_cube
from tillbook.facts.encoding import encode
from tillbook.incremental.corrections import build_restatement
from tillbook.kpis.rollup import roll_up
from tillbook.models.return_risk import build_labelled_sales
from tillbook.operators import key_groups, lookup, sieve
from tillbook.report.page_facts import as_json
from tillbook.schemas import INVENTORY, MASTER_TABLES, TRANSACTIONS
from tillbook.settings import DEFAULT_SETTINGS
from tillbook.storage.stored_table import Partitioning, StoredTable
from tillbook.storage.workspace import materialize
from tillbook.validation.review import get_rejected_transactions


@pytest.fixture
def sifting(spark, monkeypatch):
    """Return a session in which no set of join keys is small enough to broadcast."""
    monkeypatch.setattr(sieve, "FEW_KEYS_BYTES", 0)
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def large(sifting, monkeypatch):
    """Return the `sifting` session, with all but the smallest tables treated as large."""
    monkeypatch.setattr(key_groups, "LARGE_TABLE_BYTES", 6_000)
    return sifting


def measure_max_shuffle_rows(df):
    """Execute `df` and return the maximum number of rows written by any shuffle in its plan."""

    def max_records_written(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return max_records_written(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return max_records_written(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_counts = [
            max_records_written(children.apply(i)) for i in range(children.size())
        ]
        return max([metric.get().value() if metric.isDefined() else 0, *child_counts])

    df.collect()
    return max_records_written(df._jdf.queryExecution().executedPlan())


def generate_bulk_sales():
    return [sale(f"T{i}") for i in range(2_000)]


@pytest.mark.parametrize(
    "blocks", [1, sieve.BLOCKS], ids=["overfull filter", "sparse filter"]
)
def test_bloom_filter_joins_match_plain_joins(large, monkeypatch, blocks):
    monkeypatch.setattr(sieve, "BLOCKS", blocks)
    df = large.range(900).selectExpr("nullif(id % 700, 3) AS key", "id")
    keys_df = large.range(400).selectExpr("int(nullif(id % 300 * 2, 4)) AS key")
    join_fns = {
        "semi": sieve.matching,
        "anti": sieve.not_matching,
        "left": sieve.with_matches,
    }
    for how, join_fn in join_fns.items():
        assert collect_tuples(join_fn(df, keys_df, "key"), "id") == collect_tuples(
            df.join(keys_df, "key", how), "id"
        )


def test_validation_shuffles_only_rows_with_duplicate_ids(large, tmp_path):
    rows = [*generate_bulk_sales(), sale("T1"), sale("T2", quantity="2")]
    clean_df = (
        Chain(large, create_data_dir(tmp_path, pos_transactions=rows))
        .ledger(TRANSACTIONS)
        .clean()
    )
    assert measure_max_shuffle_rows(clean_df) < 100 and len(clean_df.collect()) == 1_999


def test_large_table_validation_rejects_same_rows_as_reference(large, awkward_dir):
    chain = Chain(large, awkward_dir).keep(*MASTER_TABLES).keep(TRANSACTIONS)
    rejected_df = get_rejected_transactions(chain.ledger(TRANSACTIONS))

    assert key_groups.is_large(chain.raw(TRANSACTIONS))
    assert_same_rows(
        records(rejected_df), run_reference_sql(awkward_dir, "quarantine_transactions")
    )


def test_chains_with_different_master_data_share_one_transaction_scan(spark, tmp_path):
    rows = [sale("T1", quantity=" 1")]
    data_dir = create_data_dir(
        tmp_path, pos_transactions=rows, stores_reissued=[store("S2")]
    )
    chain = Chain(spark, data_dir)
    rejected_df = chain.keep_beside(REISSUED_MASTERS).ledger(TRANSACTIONS).quarantine()

    assert collect_tuples(chain.sales, "quantity") == [(1,)]
    assert collect_tuples(rejected_df, "quantity", "rule_id") == [
        (" 1", "TRANSACTIONS_STORE_ID_UNKNOWN")
    ]
    assert not any(
        data_dir in path for path in chain.sales.inputFiles() + rejected_df.inputFiles()
    )


def test_read_after_upsert_shuffles_only_changed_keys(large, tmp_path):
    table = StoredTable(large, str(tmp_path), ["id"], Partitioning("half", "id % 2"))
    table.replace(large.range(5_000).selectExpr("id", "0 AS version"))
    table.upsert(
        large.range(10).selectExpr("id", "1 AS version"), cleared=large.range(20)
    )
    matched_df = table.read_matching(large.range(9, 30, 10), "id")

    assert (
        measure_max_shuffle_rows(table.read()) < 100
        and measure_max_shuffle_rows(matched_df) < 100
    )
    assert table.read().count() == 4_990 and collect_tuples(matched_df) == [
        (9, 1),
        (29, 0),
    ]


def test_fact_refresh_diffs_only_refreshed_store_days(sifting, tmp_path):
    data_dir = create_data_dir(
        tmp_path,
        articles=[article(f"A{i}") for i in range(500)],
        pos_transactions=[sale(f"T{i}", article_id=f"A{i}") for i in range(500)],
        inventory=[snapshot()],
        till_files=[till_file(1, [sale("T900", "2024-03-05")])],
    )
    facts_df = JOBS["refresh_all_facts"](sifting, data_dir)

    assert measure_max_shuffle_rows(facts_df) < 100
    assert Counter((row.fact_table, row.change) for row in facts_df.collect()) == {
        ("sales", "unchanged"): 500,
        ("sales", "inserted"): 1,
        ("reconcile", "updated"): 1,
        ("periods_by_day", "unchanged"): 1,
        ("periods_by_day", "inserted"): 1,
    }


def test_merge_returns_unchanged_sales_without_shuffling_them(sifting, tmp_path):
    late_files = [till_file(1, [sale("T5", quantity="2"), sale("T9000")])]
    data_dir = create_data_dir(
        tmp_path, pos_transactions=generate_bulk_sales(), till_files=late_files
    )
    merged_df = JOBS["merge_late_sales"](sifting, data_dir)

    assert measure_max_shuffle_rows(merged_df) < 100
    change_counts = Counter(row.change for row in merged_df.collect())
    assert change_counts == {"unchanged": 1_999, "removed": 1, "inserted": 1}


def test_validation_is_reused_when_selection_changes_but_not_when_rules_change(
    spark, tmp_path
):
    chain = Chain(spark, create_data_dir(tmp_path, pos_transactions=[sale()])).keep(
        TRANSACTIONS
    )
    filtered_chain = chain.with_settings(
        replace(DEFAULT_SETTINGS, date_from="2024-04-01")
    )
    strict_chain = chain.with_settings(replace(DEFAULT_SETTINGS, price_tolerance=0.1))

    assert filtered_chain.ledger(TRANSACTIONS) is chain.ledger(TRANSACTIONS)
    assert (chain.sales.count(), filtered_chain.sales.count()) == (1, 0)
    assert not strict_chain.ledger(TRANSACTIONS).is_stored


def test_rollup_shuffles_each_customer_once(spark):
    sales_df = spark.range(6_000, numPartitions=1).selectExpr(
        *["string(id % 2) region", "string(id % 3) category", "string(id % 5) month"],
        *["'S1' store_id", "string(id DIV 30) customer_id"],
        *["1L transactions", "1L units", "2D revenue", "1D cost"],
    )
    rollup_df = roll_up(sales_df)
    assert measure_max_shuffle_rows(rollup_df) <= 200
    assert Counter(row.customers for row in rollup_df.collect()) == {200: 3 * 4 * 6}


def test_as_json_serializes_doubles_like_to_json(spark):
    literals = (
        "'0.1', '-0.0', '1e300', '1e-12', '12345678.9', 'inf', '-inf', 'NaN', NULL"
    )
    numbers_df = spark.sql(
        f"SELECT double(col) AS number FROM explode(array({literals}))"
    )
    serialized_df = numbers_df.withColumn("ours", as_json("number", "double"))
    assert collect_tuples(
        serialized_df.selectExpr("'[' || ours || ']' AS text")
    ) == collect_tuples(numbers_df.selectExpr("to_json(array(number)) AS text"))


def test_high_cardinality_column_profile_matches_reference(
    large, awkward_dir, monkeypatch
):
    monkeypatch.setattr(raw_values, "MANY_VALUES", 30)
    profile_df = raw_values.column_profile(large, awkward_dir)
    assert_same_rows(
        records(profile_df), run_reference_sql(awkward_dir, "column_profile")
    )


def test_sales_without_matching_return_are_labelled_without_shuffle(sifting, tmp_path):
    sale_and_return = [
        sale("T8000", customer_id="C2"),
        sale("T9000", customer_id="C2", quantity="-1"),
    ]
    data_dir = create_data_dir(
        tmp_path, pos_transactions=generate_bulk_sales() + sale_and_return
    )
    chain = Chain(sifting, data_dir).keep(*MASTER_TABLES).keep(TRANSACTIONS)
    labelled_df = build_labelled_sales(chain.sales, chain.returns)

    assert measure_max_shuffle_rows(labelled_df) < 100
    assert [row.transaction_id for row in labelled_df.collect() if row.returned] == [
        "T8000"
    ]


def test_deduplication_does_not_shuffle_unique_rows(large, awkward_dir):
    deduplicated_df = key_groups.drop_duplicate_rows(
        materialize(large.range(2_010).selectExpr("id % 2000 id"))
    )
    assert (
        measure_max_shuffle_rows(deduplicated_df) < 100
        and len(deduplicated_df.collect()) == 2_000
    )
    job_name = "currency_unit_evidence"
    assert_same_rows(
        records(JOBS[job_name](large, awkward_dir)),
        run_reference_sql(awkward_dir, job_name),
    )


def test_restatement_shuffles_only_corrected_sales(large):
    sales_df = large.range(2_000).selectExpr(
        *["string(id) transaction_id", "'S1' store_id", "DATE '2024-03-04' sale_date"],
        *["1L quantity", "2D selling_price", "0D discount_pct"],
    )
    restatement_df = build_restatement(
        sales_df, sales_df, large.sql("SELECT '7' transaction_id, 'replace' decision")
    )
    assert measure_max_shuffle_rows(restatement_df) < 100
    assert collect_tuples(restatement_df) == [
        ("S1", "2024-03", 2_000, 2_000, 1, 4_000, 4_000)
    ]


def test_cube_reconciliation_does_not_shuffle_articles_without_snapshots(
    sifting, tmp_path, monkeypatch
):
    def replace_spy(table, df):
        shuffle_rows_by_table[table.path.rpartition("/")[2]] = measure_max_shuffle_rows(
            df
        )
        return original_replace(table, df)

    shuffle_rows_by_table = {}
    original_replace = StoredTable.replace
    monkeypatch.setattr(StoredTable, "replace", replace_spy)
    data_dir = create_data_dir(
        tmp_path,
        articles=[article(f"A{i}") for i in range(500)],
        pos_transactions=[sale(f"T{i}", article_id=f"A{i}") for i in range(500)],
        inventory=[snapshot()],
    )
    chain = Chain(sifting, data_dir).keep(*MASTER_TABLES).keep(TRANSACTIONS, INVENTORY)
    monkeypatch.setattr(key_groups, "LARGE_TABLE_BYTES", 0)
    cube = build_cube(chain, names=["reconcile"])

    assert (
        collect_tuples(cube["reconcile"], "difference") == [(-2,)]
        and shuffle_rows_by_table["reconcile"] < 100
    )


def test_only_candidate_duplicates_are_grouped(large, tmp_path):
    data_dir = create_data_dir(
        tmp_path, pos_transactions=[*generate_bulk_sales(), sale("T1"), sale("T1")]
    )
    groups_df = JOBS["exact_copy_groups"](large, data_dir)
    assert measure_max_shuffle_rows(groups_df) < 100
    assert [(row.fields[0], row.copies) for row in groups_df.collect()] == [("T1", 2)]


def test_facts_are_encoded_without_shuffle(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    cube = build_cube(
        Chain(session, create_data_dir(tmp_path, pos_transactions=[sale()]))
    )
    sales_df = encode(cube)["sales"]
    assert measure_max_shuffle_rows(sales_df) == 0 and collect_tuples(
        sales_df, "store_index", "units"
    ) == [(0, 1)]
