"""Generate small input tables with ties, boundary values, duplicates, hot keys and malformed text.

All data is synthetic, including the statements, plans, names and addresses.
"""

from collections.abc import Iterator
from decimal import Decimal
from pathlib import Path
from random import Random

from dbvitals.sources.schemas import ORDER_STATUSES
from tests.rows import ago, append_input_file

INSTANCE_IDS = (1, 1, 1, 2, 3, -4)
TABLE_NAMES = (
    "orders",
    "Orders",
    "resorts",
    "größen",
    "t_1",
    "t_2",
    "t_3",
    "😀",
    "\uffee",
    "on",
)
SCHEMAS = ("public", "public", "public", "Public", "archive")
SIZES_IN_BYTES = (0, 8192, 10239, 10240, 10485247, 10485248, 5 * 2**40, 10 * 2**50)
STATEMENTS = (
    "SELECT * FROM t_1 WHERE id = {n}",
    "select  *\tfrom t_1\r\nwhere id = {n} ",
    "UPDATE t SET a = 'it''s {n}', b = -{n}.50 WHERE c = $1",
    " \n insert INTO t VALUES ({n}, 1.2.3, a1.5, é{n}, .5, 7.)",
    "DELETE FROM t WHERE note = 'cut off {n}",
    "/* don't {n} */ SELECT '', '''', '😀'{n}\x0b\x0c\xa0",
    "",
    None,
)


def _query_log(random: Random) -> Iterator[dict]:
    edge_case_ms = (
        None,
        0.0,
        0.0005,
        1.0005,
        99.9995,
        100.0,
        500.005,
        1000.004,
        1000.005,
        86_400_000.5,
    )
    for exec_id in range(1, 3001):
        is_hot_key = random.random() < 0.45
        hours = random.choice((-1, 0, 1, 2, 168, 169, 200, 336, 337))
        template = (
            STATEMENTS[0]
            if is_hot_key and random.random() < 0.93
            else random.choice(STATEMENTS)
        )
        typical_ms = round(random.expovariate(1 / 40) * (5 if hours <= 168 else 1), 4)
        blocker_ids = (
            exec_id,
            exec_id - 1,
            exec_id - 2,
            exec_id + 1,
            7,
            9999,
            None,
            None,
            None,
        )
        yield {
            "exec_id": exec_id,
            "instance_id": 1 if is_hot_key else random.choice(INSTANCE_IDS),
            "session_id": 1 if is_hot_key else random.choice((None, 2, 3)),
            "started_at": ago(hours=hours, microseconds=random.choice((0, 0, 1, -1))),
            "query_text": template and template.format(n=random.randrange(1000)),
            "exec_ms": (
                random.choice(edge_case_ms) if random.random() < 0.1 else typical_ms
            ),
            "row_count": random.choice((None, 0, 5)),
            "shared_blks_hit": random.choice((None, 0, random.randrange(1000))),
            "shared_blks_read": random.choice((None, 0, random.randrange(50))),
            "blocked_by": random.choice(blocker_ids),
        }


def _snapshots(random: Random, id_column: str) -> Iterator[dict]:
    """Yield snapshot keys for intermittently present objects, plus a frequently captured one."""
    for instance_id in random.sample(sorted(set(INSTANCE_IDS)), 3):
        for days in (6, 4.5, 2, 0.25):
            for object_id in random.sample(range(1, 61), 50):
                captured_at = ago(days=days, microseconds=instance_id)
                yield {
                    "instance_id": instance_id,
                    "captured_at": captured_at,
                    id_column: object_id,
                }
    for minutes in range(1000):
        yield {"instance_id": 6, "captured_at": ago(minutes=minutes), id_column: 1}


def _block_stats(random: Random, prefix: str) -> dict:
    pairs = (
        (0, 0),
        (95, 5),
        (9499, 501),
        (99, 1),
        (9899496, 100504),
        (10**15, 10**13),
        (0, 3),
    )
    return dict(
        zip((f"{prefix}_blks_hit", f"{prefix}_blks_read"), random.choice(pairs))
    )


def _statement_stats(random: Random) -> Iterator[dict]:
    avg_times_ms = (
        0,
        49.999,
        50,
        99.999,
        100,
        100.005,
        500,
        500.005,
        1000.004,
        1000.005,
    )
    for row in _snapshots(random, "query_id"):
        calls = random.choice((0, 2, 3, 4, 5, 7, 20))
        yield {
            **row,
            "query_text": random.choice((*STATEMENTS, "😀" * 130, "\uffee")),
            "calls": calls,
            "total_exec_time": round(calls * random.choice(avg_times_ms), 3),
            "row_count": random.choice((0, 1, 5, 10**15 + 1)),
            **_block_stats(random, "shared"),
        }


def _table_stats(random: Random) -> Iterator[dict]:
    for row in _snapshots(random, "relid"):
        yield {
            **row,
            "schemaname": random.choice(SCHEMAS),
            "relname": random.choice(TABLE_NAMES),
            "seq_scan": random.choice((0, 10, 11, 1000, 1001)),
            "idx_scan": random.choice((None, 0, 4, 5, 499, 500)),
            "n_live_tup": random.choice((0, 100, 101, 1000, 100_000, 100_000)),
            "n_dead_tup": random.choice((0, 200, 201, 20_004, 20_005, 50_004, 50_005)),
            "last_vacuum": random.choice((None, ago(days=9))),
            "last_autovacuum": random.choice((None, ago(days=8), ago(days=10))),
            "total_bytes": (
                8192 if row["relid"] < 9 else random.choice(SIZES_IN_BYTES[:-1])
            ),
            **_block_stats(random, "heap"),
        }


def _index_stats(random: Random) -> Iterator[dict]:
    names = (
        "t_pkey",
        "xpkey",
        "pkey",
        "t_PKEY",
        "😀pkey",
        "\npkey",
        "t_pkey\n",
        "idx-orders-old",
    )
    names += (
        "IDX_ORDERS",
        "idx_orders",
        "idx_orders_customer_date_status",
        "idx😀orders",
    )
    for row in _snapshots(random, "indexrelid"):
        yield {
            **row,
            "relid": random.randrange(1, 70),
            "schemaname": random.choice(SCHEMAS),
            "relname": random.choice(TABLE_NAMES),
            "indexrelname": random.choice(names),
            "idx_scan": random.choice((0, 0, 0, 0, 7, 10**12)),
            "idx_tup_read": random.randrange(9),
            "index_bytes": random.choice(SIZES_IN_BYTES),
            **_block_stats(random, "idx"),
        }


def _table_catalog(random: Random) -> Iterator[dict]:
    for instance_id in (*sorted(set(INSTANCE_IDS)), 5):
        for schema in sorted(set(SCHEMAS)):
            for name in random.sample(TABLE_NAMES, 8):
                yield {
                    "instance_id": instance_id,
                    "schemaname": schema,
                    "tablename": name,
                    "parent_table": random.choice((None, *TABLE_NAMES)),
                }


def _relation_files(random: Random) -> Iterator[dict]:
    for i in range(300):
        yield {
            "instance_id": i // 100,
            "schemaname": random.choice(SCHEMAS),
            "relname": random.choice(TABLE_NAMES),
            "indexrelname": random.choice((None, "", "a", "A")),
            "file_path": f"base/{i % 100}",
            "file_size": random.choice(SIZES_IN_BYTES),
        }


def _plan_lines(random: Random, depth: int = 0) -> Iterator[str]:
    relation = random.choice(
        (*TABLE_NAMES, '"Order Items"', f"chain_{random.randrange(400)}")
    )
    scans = (
        "Seq Scan",
        "Parallel Seq Scan",
        "SEQ SCAN",
        "Index Scan using i",
        "Bitmap Heap Scan",
    )
    scans += (
        "Bitmap Index Scan",
        'Index Only Scan using "I"',
        "İndex Scan",
        "Update",
        "CTE Scan",
    )
    num_children = 0 if depth > 2 else random.choice((0, 0, 1, 2))
    internal_nodes = (
        "Sort",
        "Hash Join",
        "Hash Left Join",
        "Nested Loop",
        "Merge Join",
        "Gather",
    )
    label = (
        random.choice(internal_nodes)
        if num_children
        else f"{random.choice(scans)} on {relation} x"
    )
    row_counts = (0, 1, 9, 10, 100, 10**20)
    actual_stats = f" (actual time=0.001..{random.choice(('0.1', '0.3', '0', '2.500'))}"
    actual_stats += (
        f" rows={random.choice(row_counts)} loops={random.choice((0, 1, 1, 3))})"
    )
    cost = random.choice(("4.05", "7", "1200.50", "9" * 400))
    yield (
        f"{' ' * (6 * depth - 4) + '->  ' if depth else ''}{label}  "
        f"(cost=0.00..{cost} rows={random.choice(row_counts)} width=8)"
        f"{random.choice((actual_stats,) * 6 + (' (never executed)', ''))}"
    )
    details = (
        "Filter: ((a = 1) AND (b > 2))",
        f"Rows Removed by Filter: {random.choice((0, 5, 900))}",
        "Rows Removed by Filter: 44",
        "Rows Removed by Join Filter: 7",
        "Sort Method: quicksort  Memory: 25kB",
        f"Sort Method: external merge  Disk: {random.choice((8, 2048))}kB  Memory: 1kB",
        "Sort Method: external  Dis\u212a: 5kB",
        "InitPlan 1 (cost=0.00..",
    )
    yield from (" " * (6 * depth + 2) + line for line in random.sample(details, 2))
    for _ in range(num_children):
        yield from _plan_lines(random, depth + 1)


def _plan_text(random: Random) -> str | None:
    timings = (
        "Planning Time: 0.055 ms",
        f"Execution Time: {random.choice((0, 0.025, 4, 8.0))} ms",
    )
    text = "\n".join(
        (*random.choice(((), (), ("QUERY PLAN", ""))), *_plan_lines(random), *timings)
    )
    truncated = text[: random.randrange(len(text))]
    malformed = (
        text.lower(),
        text.replace("\n", "\r\n"),
        truncated,
        f"{text}\n{text}",
        "",
        None,
    )
    return text if random.random() < 0.6 else random.choice(malformed)


def _query_plans(random: Random) -> Iterator[dict]:
    for plan_id in range(1, 1601):
        is_hot_key = random.random() < 0.65
        phases = (None,) * 30 if is_hot_key else ("before", "after", "BEFORE", None)
        yield {
            "plan_id": plan_id * 3,
            "instance_id": 1 if is_hot_key else random.choice(INSTANCE_IDS),
            "query_id": 1 if is_hot_key else random.randrange(1, 20),
            "captured_at": ago(
                days=random.randrange(7), microseconds=random.choice((0, 0, 1))
            ),
            "phase": random.choice((*phases, "before", "after")),
            "query_text": random.choice(("SELECT 1", "😀" * 250, "SELECT\r\n2")),
            "plan_text": _plan_text(random),
            "error_text": random.choice((None,) * 20 + ("", "no\nentry", "é" * 400)),
        }


def _slow_plans(random: Random) -> Iterator[dict]:
    for i in range(200):
        ids = {"plan_id": i * 3 + 1, "instance_id": random.choice(INSTANCE_IDS)}
        yield ids | {"plan_text": _plan_text(random)}


def _plan_schemas(random: Random) -> Iterator[dict]:
    for plan_id in random.sample(range(5000), 2000):
        for node_no in (1, 2, 4):
            yield {
                "plan_id": plan_id,
                "node_no": node_no,
                "schemaname": random.choice(SCHEMAS),
            }


def _index_definitions(random: Random) -> Iterator[dict]:
    for index_id in range(600):
        keys = random.sample(("a", "b", "lower(a)"), random.choice((1, 1, 2, 3)))
        statuses = random.choices(ORDER_STATUSES[:3], k=random.randrange(4))
        yield {
            "instance_id": random.choice(INSTANCE_IDS),
            "indexrelid": index_id,
            "schemaname": random.choice(SCHEMAS),
            "relname": random.choice(TABLE_NAMES[:3]),
            "key_columns": [key + random.choice(("", " DESC")) for key in keys],
            "is_unique": random.random() < 0.15,
            "is_valid": random.random() < 0.85,
            "filter_column": random.choice((None, None, "status", "status", "")),
            "filter_values": random.choice((None, statuses, statuses)),
        }


def _diagnostic_log(random: Random) -> Iterator[dict]:
    for log_id in random.sample(range(-50, 1000), 250):
        checked_at = ago(
            days=random.choice((10, 11, 12, 15, 16)), microseconds=random.choice((0, 1))
        )
        yield {
            "log_id": log_id,
            "instance_id": random.choice((*INSTANCE_IDS, 1000 + log_id)),
            "check_name": random.choice(("a", "A", "b", "c", "d", "é" * 100)),
            "severity": random.choice((None, "OK", "WARN", "CRITICAL")),
            "finding": random.choice(("", ' a "b"\r\nc ', "\ufeff😀\u2028\t\x85|")),
            "recommendation": random.choice((None, "", "do\nit")),
            "checked_at": None if random.random() < 0.1 else checked_at,
        }


CUSTOMER_IDS = (-3, 1, 7, 100, 500, 501)
PRODUCT_IDS = (2, 3, 10)


def _shop_customers(random: Random) -> Iterator[dict]:
    for customer_id in CUSTOMER_IDS:
        yield {
            "customer_id": customer_id,
            "email": f"c{customer_id}@example.com",
            "full_name": random.choice(("", " Ann ", "😀" * 100, "\uffee")),
            "created_at": random.choice((None, ago(days=25_000, microseconds=1))),
            "is_premium": random.choice((None, True, False)),
        }


def _shop_products(random: Random) -> Iterator[dict]:
    for product_id in PRODUCT_IDS:
        yield {
            "product_id": product_id,
            "price": Decimal(random.choice(("0.00", "-0.50", "9.99"))),
        }


def _shop_orders(random: Random) -> Iterator[dict]:
    for order_id in range(2, 4000, 2):
        order_date = ago(
            days=random.choice((0, 5, 90)), microseconds=random.choice((0, 1, -1))
        )
        yield {
            "order_id": order_id,
            "customer_id": random.choice((None, *CUSTOMER_IDS, *(500,) * 5)),
            "product_id": random.choice((None, *PRODUCT_IDS)),
            "quantity": random.choice((-1, 0, 2)),
            "total_amount": Decimal(random.choice(("-0.05", "12.30", "99999999.99"))),
            "status": random.choice((None, *ORDER_STATUSES, *("DELIVERED",) * 8)),
            "order_date": None if random.random() < 0.1 else order_date,
        }


def _staged_rows(random: Random) -> Iterator[dict]:
    def sample_value(valid: object, *edge_cases: object) -> object:
        return valid if random.random() < 0.93 else random.choice(edge_cases)

    def sample_amount() -> Decimal | None:
        valid = random.choice(("1.0050", "-1.0050", "99999999.9949"))
        text = sample_value(valid, None, "99999999.9950", "-99999999.9950")
        return text and Decimal(text)

    for row_id in range(1, 901):
        target = random.choice(
            ("customers", "products", "orders", "order_status", "Orders")
        )
        is_order = target == "orders"
        new_id = 5000 + row_id
        existing_order_id = random.randrange(0, 60, 2)
        row = {
            "row_id": row_id,
            "batch_id": row_id // 6,
            "sent_at": ago(hours=random.randrange(2)),
            "target_table": target,
            "order_id": sample_value(
                new_id if is_order else existing_order_id, None, 2, 3, 3
            ),
            "customer_id": sample_value(7 if is_order else new_id, None, 1, 4, 4),
            "product_id": sample_value(2 if is_order else new_id, None, 3, 4, 4),
            "quantity": sample_value(1, None, 0),
            "unit_price": sample_amount(),
            "total_amount": sample_amount(),
            "status": sample_value(
                random.choice(ORDER_STATUSES), None, "", "pending", "P" * 21
            ),
            "order_date": sample_value(ago(days=1), None),
            "email": sample_value(
                f"n{row_id}@example.com", None, "c1@example.com", "twin", "e" * 256
            ),
            "full_name": sample_value("😀" * 100, None, "", "n" * 100 + " "),
            "country": sample_value("c" * 50, None, "c" * 51),
            "is_premium": sample_value(True, None),
            "product_name": sample_value("p" * 200, None, "p" * 201),
            "category": sample_value("Toys", None, "c" * 51),
            "price": sample_amount(),
            "stock_qty": sample_value(3, None),
            "created_at": sample_value(ago(days=2), None),
        }
        defaulted = (
            "order_id",
            "customer_id",
            "product_id",
            "created_at",
            "order_date",
        )
        omittable = (
            *defaulted * 4,
            *("is_premium", "stock_qty") * 4,
            "email",
            "quantity",
        )
        omitted = random.choices(
            (*omittable, None, "CREATED_AT"), k=random.randrange(5)
        )
        yield row | {name: None for name in omitted if name in row} | {
            "omitted": omitted
        }


_UNIQUE_TABLE_GENERATORS = (
    _diagnostic_log,
    _shop_customers,
    _shop_products,
    _shop_orders,
)
_DUPLICATED_TABLE_GENERATORS = (
    _query_log,
    _statement_stats,
    _table_stats,
    _index_stats,
    _table_catalog,
    _relation_files,
    _query_plans,
    _slow_plans,
    _plan_schemas,
    _index_definitions,
    _staged_rows,
)


def write_edge_case_tables(data_dir: Path, seed: int) -> None:
    """Write each input table as three files in random row order, with duplicates in some tables."""
    for generator in (*_UNIQUE_TABLE_GENERATORS, *_DUPLICATED_TABLE_GENERATORS):
        table_name = generator.__name__.removeprefix("_")
        random = Random(f"{seed}/{table_name}")
        rows = list(generator(random))
        if generator in _DUPLICATED_TABLE_GENERATORS:
            rows += random.choices(rows, k=len(rows) // 10)
        random.shuffle(rows)
        for part in range(3):
            append_input_file(data_dir, table_name, rows[part::3])
