"""Tests for scan column extraction, index advice and the maintenance plan, on synthetic plans."""

import re
from decimal import Decimal

import pytest

from dbvitals.plans import jobs
from dbvitals.plans.advice import SOURCE_TABLES, propose_indexes
from dbvitals.plans.maintenance import build_maintenance_plan
from dbvitals.plans.scan_columns import plan_scan_columns
from dbvitals.sources import scratch
from dbvitals.sources.readers import SourceError, read_tables
from tests.comparison import run_sql
from tests.rows import ago, append_input_file, node, read_latest_report, table, values

OPEN_STATUS_FILTER = "((status)::text = ANY ('{PROCESSING,PENDING}'::text[]))"
HISTORY_FILTER = (
    "((customer_id = 500) AND (order_date >= (now() - '90 days'::interval)) "
    "AND (order_date <= now()) AND ((status)::text = 'DELIVERED'::text))"
)
THREE_TABLE_JOIN_PLAN = "\n".join(
    [
        node(0, "Sort"),
        "  Sort Key: o.order_date DESC",
        node(1, "Hash Join"),
        node(2, "Nested Loop"),
        node(3, "Index Scan using customers_pkey on customers c"),
        node(3, "Seq Scan on orders o"),
        f"      Filter: {HISTORY_FILTER}",
        "      Rows Removed by Filter: 990",
        node(2, "Hash"),
        node(3, "Seq Scan on products p"),
    ]
)


def scan(table_name, condition, sort_key=None, removed=990):
    lines = [node(0, "Sort"), f"  Sort Key: {sort_key}"] if sort_key else []
    lines.append(node(1 if sort_key else 0, f"Seq Scan on {table_name} o"))
    return "\n".join(
        [*lines, f"    Filter: {condition}", f"    Rows Removed by Filter: {removed}"]
    )


def extract_columns_per_plan(spark, plan_texts, *columns):
    plans_df = table(spark, "slow_plans", [{"plan_text": text} for text in plan_texts])
    rows = values(
        plan_scan_columns(table(spark, "query_plans"), plans_df), "plan_id", *columns
    )
    return [
        [row[1:] for row in rows if row[0] == n] for n in range(1, len(plan_texts) + 1)
    ]


def test_extracts_only_conjunctive_comparisons(spark):
    cases = {
        "((a = 7) AND ((b = 1) OR ((c = 2) AND (d = 3))))": "a number",
        "((a = -7.5) and ((b > 1) AND (o.c = $1)))": "a number, b range, c text",
        "((NOT ((a = 1) AND (b = 2))) AND (c = '5'::numeric(10,2)))": "c number",
        "a = 1 AND b = 'x) AND (c = 2 OR d''e'": "a number, b text",
        '((("Tier")::character varying = \'x\') AND ("Tier" > 1))': "Tier text",
        "((a < '2025-01-01'::timestamp with time zone) AND (b = true))": "a range, b text",
        "((a = ANY ('{1, 2}'::bigint[])) AND (b = ANY (ARRAY['x'::text])))": "a number, b list",
        "((a = b) AND (lower(c) = 'x') AND (d <> 1) AND (e IS NULL) AND (f > (g + 1)))": "",
        "(((a + 1) = 2) AND (1 = b) AND coalesce((c = 1), true) AND (d = ALL ('{1}')))": "",
        "(a = 1) AND (b = 2) OR (c = 3)": "",
        "((a = 1) AND (b = 2)": "",
        "(a = 1)) AND ((b = 2)": "",
        "(a = 1) AND (b = 'cut)": "",
        "": "",
    }
    extracted = extract_columns_per_plan(
        spark, [scan("t", text) for text in cases], "column_name", "kind"
    )
    actual = (", ".join(map(" ".join, columns)) for columns in extracted)
    assert dict(zip(cases, actual, strict=True)) == cases


def test_any_array_becomes_sorted_deduplicated_in_predicate(spark):
    plan_text = scan("t", """(label = ANY ('{"zö, fen",Vek,d''osk,Vek}'::text[]))""")
    assert extract_columns_per_plan(spark, [plan_text], "predicate") == [
        [("label IN ('Vek', 'd''osk', 'zö, fen')",)]
    ]


def test_scan_uses_nearest_sort_only_if_keys_are_its_own_plain_columns(spark):
    agg_plan = [
        node(0, "Sort"),
        "  Sort Key: a",
        node(1, "HashAggregate"),
        node(2, "Seq Scan on t"),
    ]
    sort_keys = ["b DESC, o.a\r", "t.a", "c.b, o.a", "(lower(a))", "a DESC NULLS LAST"]
    plan_texts = [*(scan("t", "", key) for key in sort_keys), "\n".join(agg_plan)]
    first, *others = extract_columns_per_plan(
        spark, plan_texts, "column_name", "sort_position", "descending"
    )
    assert first == [("a", 2, False), ("b", 1, True)] and not any(others)


def split_conjuncts(condition):
    """Recursively split a fully parenthesised filter into conjuncts. Literals must be masked."""
    inner, depth, top_level = condition[1:-1], 0, ""
    for char in inner:
        depth += (char == "(") - (char == ")")
        top_level += "_" if depth else char.upper()
    if " OR " in top_level or top_level.startswith("NOT "):
        return []
    if " AND " not in top_level:
        return [condition]
    spans = (match.span() for match in re.finditer(r"_+\)", top_level))
    return [
        conjunct
        for start, end in spans
        for conjunct in split_conjuncts(inner[start:end])
    ]


def test_sample_plan_filter_columns_match_reference_parser(spark, data_dir):
    query = """SELECT plan_id, plan_text FROM query_plans WHERE error_text IS NULL
               UNION SELECT plan_id, plan_text FROM slow_plans"""
    comparison_re = (
        r"""\(+"?(\w+)"?(?:\)::text)? (?:=|[<>]=?) (?:[0-9']|\(?now|(?i:any))"""
    )
    expected = set()
    for plan in run_sql(query, data_dir).to_pylist():
        segments = re.split(r"(.*\(cost=.* width=\d+\))", plan["plan_text"] or "")
        for node_no, (header, details) in enumerate(
            zip(segments[1::2], segments[2::2]), start=1
        ):
            filter_match = re.search(r"(?im)^ *Filter: (.*?)\r?$", details)
            masked = re.sub("('[^']*')+", "''", filter_match[1]) if filter_match else ""
            is_balanced = (
                masked.count("(") == masked.count(")") and masked.count("'") % 2 == 0
            )
            if "seq scan" in header.lower() and is_balanced:
                matches = filter(
                    None,
                    (re.match(comparison_re, part) for part in split_conjuncts(masked)),
                )
                expected |= {(plan["plan_id"], node_no, match[1]) for match in matches}
    result_df = jobs.plan_scan_columns(spark, data_dir).where("kind IS NOT NULL")
    assert values(result_df, "plan_id", "node_no", "column_name") == sorted(expected)


def build_source_tables(captures, **overrides):
    """Build source rows with a statement totalling 1000 ms per capture. Only `tiny` is small."""
    plans = [{"query_id": n} | capture for n, capture in enumerate(captures, start=1)]
    nodes = [{"plan_id": n, "node_no": k} for n in range(1, 20) for k in range(1, 9)]
    table_stats = [
        {"relname": "t", "n_live_tup": 10**6},
        {"relname": "tiny", "n_live_tup": 50},
    ]
    return dict.fromkeys(SOURCE_TABLES, ()) | {
        "query_plans": plans,
        "plan_schemas": nodes,
        "statement_stats": [{"calls": 5, "total_exec_time": 1000}] * len(plans),
        "table_stats": table_stats,
        **overrides,
    }


def get_index_proposals(spark, captures, **overrides):
    tables = {
        name: table(spark, name, rows)
        for name, rows in build_source_tables(captures, **overrides).items()
    }
    return propose_indexes(tables)


def test_proposes_composite_and_partial_indexes(spark):
    plan_texts = [
        THREE_TABLE_JOIN_PLAN,
        scan(
            "orders", f"({OPEN_STATUS_FILTER} AND (customer_id = 7))", "order_date DESC"
        ),
        scan("t", "((owner_id = 7) AND ((a = 1) OR (b = 2)))"),
        scan("t", OPEN_STATUS_FILTER),
        scan("t", "((amount > 5) AND ((\"user\")::text = 'x'::text))", "o.placed DESC"),
    ]
    advice_df = get_index_proposals(spark, [{"plan_text": text} for text in plan_texts])
    assert [
        ddl.removeprefix("CREATE INDEX CONCURRENTLY ON ")
        for ddl in values(advice_df, "ddl")
    ] == [
        """"public"."orders" (customer_id, order_date DESC) """
        "WHERE status IN ('PENDING', 'PROCESSING');",
        '"public"."orders" (customer_id, order_date DESC, status);',
        '"public"."t" ("user", placed DESC, amount);',
        '"public"."t" (owner_id);',
        '"public"."t" (status);',
    ]


def test_returns_all_proposals_with_beneficial_ones_ranked_first(cluster):
    full_plan = scan("t", "((a = 1) AND (b > 2))")
    plan_texts = [
        *(
            full_plan.lower(),
            full_plan.replace("\n", "\r\n"),
            full_plan[:-45],
            full_plan[:20],
            "",
            None,
        ),
        scan("t", "(keeps_most = 1)", removed=5),
        scan("tiny", "(small = 1)"),
        scan("t", "(covered = 1)", removed=90),
        f"{node(0, 'Seq Scan on unlisted', ms=None)}\n  Filter: (unmeasured = 1)",
    ]
    captures = [
        {"plan_id": n, "query_id": n, "plan_text": t}
        for n, t in enumerate(plan_texts, start=1)
    ]
    resolved_captures = [
        {"plan_text": scan("t", "(is_fast = 1)"), "query_id": 99},
        {
            "plan_text": scan("t", "(indexed_since = 1)"),
            "query_id": 11,
            "captured_at": ago(days=1),
        },
        {"plan_text": node(0, "Index Scan using i on t"), "query_id": 11},
    ]
    index = {"relname": "t", "key_columns": ["covered DESC", "x"], "is_valid": True}
    advice_df = get_index_proposals(
        cluster, captures * 2 + resolved_captures, index_definitions=[index]
    )
    columns = ("index_columns", "pays", "scans", "est_saving_ms", "covered_by")
    assert values(advice_df, *columns, by="rank") == [
        ("a, b", True, 2, Decimal(1980), None),
        ("unmeasured", True, 1, None, None),
        ("small", False, 1, Decimal(990), None),
        ("covered", False, 1, Decimal(900), 1),
        ("keeps_most", False, 1, Decimal("333.33"), None),
    ]


def test_advice_on_sample_tables_is_ranked_by_estimated_saving(spark, data_dir):
    advice_pdf = jobs.composite_index_advice(spark, data_dir).toPandas()
    assert (advice_pdf.index_columns == "customer_id, order_date DESC, status").any()
    assert (advice_pdf.predicate == "status IN ('PENDING', 'PROCESSING')").any()
    for _, proposals in advice_pdf.sort_values("rank").groupby("instance_id"):
        assert list(proposals["rank"]) == list(range(1, len(proposals) + 1))
        assert proposals.pays.is_monotonic_decreasing and proposals.ddl.is_unique
        assert proposals[proposals.pays].est_saving_ms.dropna().is_monotonic_decreasing


def test_maintenance_plan_drops_only_unneeded_indexes(spark, tmp_path):
    conditions = ["(a = 1)", "((a = 1) AND (b > 2))", "(c = 1)"]
    indexes = [
        ("covers_a_proposal", ["c"], False),
        ("stands_in", ["d", "e"], False),
        ('nar"row', ["d DESC"], False),
        ("unique", ["f"], True),
        ("unused", ["g"], False),
    ]
    tables = build_source_tables(
        [{"plan_text": scan("t", condition)} for condition in conditions],
        slow_plans=[{"plan_id": 99, "plan_text": scan("t", "(without_schema = 1)")}],
        table_stats=[
            {"relid": 8, "relname": "t", "n_live_tup": 1000, "n_dead_tup": 500}
        ],
        index_stats=[{"idx_scan": 7 * (n == 2)} for n in range(len(indexes) + 1)],
        index_definitions=[
            {
                "relname": "t",
                "indexrelname": name,
                "key_columns": keys,
                "is_unique": unique,
                "is_valid": True,
            }
            for name, keys, unique in indexes
        ],
    )
    with pytest.raises(SourceError, match="is missing"):
        jobs.fleet_maintenance_plan(spark, str(tmp_path))
    for name, rows in tables.items():
        append_input_file(tmp_path, name, rows)
    plan_df = jobs.fleet_maintenance_plan(spark, str(tmp_path), out_dir=str(tmp_path))
    assert values(plan_df, "position", "action", "object_id", "index_columns") == [
        (1, "create", None, "a, b"),
        (2, "drop", 3, None),
        (3, "drop", 5, None),
        (4, "vacuum", 8, None),
    ]
    assert read_latest_report(tmp_path, "maintenance").splitlines() == [
        'CREATE INDEX CONCURRENTLY ON "public"."t" (a, b);',
        'DROP INDEX CONCURRENTLY IF EXISTS "public"."nar""row";',
        'DROP INDEX CONCURRENTLY IF EXISTS "public"."unused";',
        'VACUUM ANALYZE "public"."t";',
    ]


def test_maintenance_plan_broadcasts_only_snapshot_timestamps(
    spark, tmp_path, monkeypatch
):
    tables = build_source_tables(
        [{"plan_text": scan("t", "(a = 1)")}],
        index_stats=[{"idx_scan": 0}],
        index_definitions=[{"relname": "t", "key_columns": ["b"], "is_valid": True}],
    )
    for name, rows in tables.items():
        append_input_file(tmp_path, name, rows)
    physical_plans = []
    original_store = scratch._store

    def store_spy(df, *args):
        physical_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(df, *args)

    monkeypatch.setattr(scratch, "_store", store_spy)
    plan_df = build_maintenance_plan(read_tables(spark, str(tmp_path), *SOURCE_TABLES))
    assert values(plan_df, "position", "action") == [(1, "create"), (2, "drop")]
    plan_text = re.sub(r"#\d+L?", "", "\n".join(physical_plans))
    assert set(re.findall(r"Broadcast\w+Join \[?([^]]*)", plan_text)) == {
        "instance_id, captured_at"
    }
