"""DuckDB reference SQL for the `maintenance` queries."""

from __future__ import annotations

from collections.abc import Callable

from tillscope.queries.cycle_sql import (
    LINE_COLUMNS,
    MERGED_CUSTOMERS,
    MERGED_LINES,
    MONTH_EXPR,
    REFRESHED_METRICS,
    latest_per_key_sql,
)
from tillscope.queries.reporting_sql import (
    REPAIRABLE_CUSTOMER_IDS,
    flag_duplicate_lines_sql,
)
from tillscope.sources.dataset import EXTRACT_FILES
from tillscope.sources.schemas import DATE, INT, MONEY, RETAIL_SCHEMAS, TRANSACTIONS

_NUMERIC_PATTERNS = {INT: "[+-]?[0-9]{1,9}", MONEY: "[+-]?[0-9]{1,15}([.][0-9]+)?"}


def _normalize_extract_sql(table: str, extract: str = "") -> str:
    """Build SQL to replace nulls with empty strings and add `record_key` and `bad_number`."""
    schema = RETAIL_SCHEMAS[table]
    numeric_checks = " AND ".join(
        f"regexp_full_match(trim({field.name}, ' '), '{_NUMERIC_PATTERNS[field.dataType]}')"
        for field in schema
        if field.dataType in _NUMERIC_PATTERNS
    )
    columns = ", ".join(f"coalesce({name}, '') AS {name}" for name in schema.names)
    return f"""
        SELECT *, {schema.names[0]} AS record_key, NOT ({numeric_checks}) AS bad_number
        FROM (SELECT {columns} FROM {extract or EXTRACT_FILES[table]})
    """


def classify_records_sql(table: str, extract: str = "") -> str:
    """Build SQL to label each distinct record with its rejection reason, or null if valid.

    The query reads from `extract` if given, otherwise from the table's default extract.
    """
    return f"""
        SELECT *, CASE WHEN record_key = '' THEN 'missing_key' WHEN bad_number THEN 'bad_number'
                       WHEN count(*) OVER (PARTITION BY record_key) > 1 THEN 'repeated_key'
                  END AS reason
        FROM (SELECT *, count(*) AS source_rows FROM ({_normalize_extract_sql(table, extract)}) GROUP BY ALL)
    """


def valid_records_sql(table: str, extract: str = "") -> str:
    """Build SQL to cast the valid records from `classify_records_sql` to the table's schema."""

    def cast_column_sql(name: str) -> str:
        data_type = RETAIL_SCHEMAS[table][name].dataType
        if data_type == DATE:
            is_iso_date = (
                f"regexp_full_match({name}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
            )
            return f"if({is_iso_date} AND {name} >= '0001', try_cast({name} AS DATE), NULL) AS {name}"
        return f"try_cast({name} AS {data_type.simpleString()}) AS {name}"

    columns = ", ".join(map(cast_column_sql, RETAIL_SCHEMAS[table].names))
    return f"SELECT {columns} FROM ({classify_records_sql(table, extract)}) WHERE reason IS NULL"


def _union_extracts_sql(build_query: Callable[[str], str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, * FROM ({build_query(table)})"
        for table in RETAIL_SCHEMAS
    )


DUPLICATE_KEYS = _union_extracts_sql(lambda table: f"""
        SELECT record_key, sum(source_rows)::BIGINT AS row_count, count(*) AS versions
        FROM ({classify_records_sql(table)}) GROUP BY record_key HAVING row_count > 1
    """)

_EXTRACT_AUDITS = _union_extracts_sql(lambda table: f"""
        SELECT count(*) AS total_rows, count(*) FILTER (bad_number) AS bad_number_rows,
               count(DISTINCT record_key) FILTER (uses > 1) AS repeated_keys,
               (SELECT count(*) FROM retail_{table}) AS earlier_rows
        FROM (SELECT *, count(*) OVER (PARTITION BY record_key) AS uses FROM ({_normalize_extract_sql(table)}))
    """)

STRICT_LOAD = f"""
    SELECT * EXCLUDE (earlier_rows), sum(bad_number_rows + repeated_keys) OVER () = 0 AS loaded,
           if(loaded, total_rows, earlier_rows) AS stored_rows
    FROM ({_EXTRACT_AUDITS})
"""

LOAD_REJECTS = _union_extracts_sql(lambda table: f"""
        SELECT record_key, reason, count(*) AS records, sum(source_rows)::BIGINT AS source_rows
        FROM ({classify_records_sql(table)}) WHERE reason IS NOT NULL GROUP BY 1, 2
    """)

LOAD_TRANSACTIONS = valid_records_sql("transactions")
LOAD_CUSTOMERS = valid_records_sql("customers")
LOAD_PRODUCTS = valid_records_sql("products")

BUILD_TRANSACTIONS = """
    SELECT printf('T%010d-%d', order_id, line_no) AS transaction_id, l.customer_id, product_id,
           ordered_at::DATE AS transaction_date, if(is_return, -units, units) AS quantity,
           round(price, 2)::DECIMAL(18, 2) AS unit_price,
           round(quantity * price::DECIMAL(28, 4), 2)::DECIMAL(18, 2) AS revenue, country, channel
    FROM (SELECT DISTINCT * FROM order_lines WHERE units IS NOT NULL AND price IS NOT NULL) l
    LEFT JOIN retail_customers c ON l.customer_id = c.customer_id
"""

_IN_RESTATED_PERIOD = "transaction_date BETWEEN DATE '2024-11-01' AND DATE '2024-12-31'"
_COLUMN_DIFF_EXPRS = ", ".join(
    f"if(coalesce(n.{name}::VARCHAR, '') <> coalesce(s.{name}::VARCHAR, ''), '{name}', NULL)"
    for name in TRANSACTIONS.names
)

EXTRACT_RECONCILIATION = f"""
    SELECT coalesce(n.transaction_id, s.transaction_id) AS transaction_id,
           CASE WHEN s.transaction_id IS NULL THEN 'added'
                WHEN n.transaction_id IS NULL THEN 'missing' ELSE 'changed' END AS status,
           if(status = 'changed', concat_ws(',', {_COLUMN_DIFF_EXPRS}), NULL) AS changed_columns,
           (coalesce(n.revenue, 0) - coalesce(s.revenue, 0))::DOUBLE AS revenue_change
    FROM ({LOAD_TRANSACTIONS}) n
    FULL JOIN retail_transactions s ON n.transaction_id = s.transaction_id
    WHERE status = 'added' OR changed_columns <> '' OR status = 'missing' AND s.{_IN_RESTATED_PERIOD}
"""

RESTATE_MONTHS = f"""
    WITH kept AS (SELECT * FROM retail_transactions WHERE ({_IN_RESTATED_PERIOD}) IS NOT TRUE)
    SELECT {MONTH_EXPR} AS month, count(*) AS row_count, sum(quantity)::BIGINT AS quantity_sum,
           sum(revenue)::DOUBLE AS revenue_sum
    FROM (SELECT * FROM kept
          UNION ALL
          SELECT * FROM ({LOAD_TRANSACTIONS}) ANTI JOIN kept USING (transaction_id)
          WHERE {_IN_RESTATED_PERIOD})
    GROUP BY 1
"""

UPSERT_TRANSACTIONS = MERGED_LINES
UPSERT_CUSTOMERS = MERGED_CUSTOMERS
INCREMENTAL_RFM = REFRESHED_METRICS

CUSTOMER_HISTORY = """
    WITH records AS (
        SELECT *, row_number() OVER (
                      PARTITION BY customer_id ORDER BY sent_at NULLS FIRST, message_id) AS place
        FROM (SELECT *, false AS erased FROM retail_customers UNION BY NAME FROM customer_feed)
    ),
    unerased AS (
        FROM records QUALIFY NOT bool_or(erased) OVER (PARTITION BY customer_id ORDER BY place DESC)
    ),
    moments AS (
        SELECT *, (customer_id, country, signup_date, age_group, gender, email_opt_in) AS state
        FROM unerased QUALIFY place = max(place) OVER (PARTITION BY customer_id, sent_at)
    ),
    changes AS (
        FROM moments
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY place)
    )
    SELECT customer_id, country, signup_date, age_group, gender, email_opt_in,
           (row_number() OVER in_turn)::INTEGER AS version, sent_at AS valid_from,
           lead(sent_at) OVER in_turn AS valid_to
    FROM changes WINDOW in_turn AS (PARTITION BY customer_id ORDER BY place)
"""


def _canonical_spelling_sql(column: str) -> str:
    return f"""
        SELECT {column}, first({column}) OVER (
                   PARTITION BY nfc_normalize(lower(trim({column}, ' ')))
                   ORDER BY count(*) DESC, {column}) AS usual_{column}
        FROM retail_transactions WHERE trim({column}, ' ') <> '' GROUP BY {column}
    """


_CUSTOMER_ID_REPAIRS = (
    f"SELECT customer_id, registered_id FROM ({REPAIRABLE_CUSTOMER_IDS})"
)

_REPAIRED_LINES = f"""(
    SELECT l.* REPLACE (coalesce(registered_id, l.customer_id) AS customer_id,
                        usual_country AS country, usual_channel AS channel),
           nullif(concat_ws(',', if(registered_id IS NOT NULL, 'customer_id', NULL),
                            if(l.country IS DISTINCT FROM usual_country, 'country', NULL),
                            if(l.channel IS DISTINCT FROM usual_channel, 'channel', NULL)), '')
               AS changed_columns
    FROM retail_transactions l LEFT JOIN ({_CUSTOMER_ID_REPAIRS}) USING (customer_id)
    LEFT JOIN ({_canonical_spelling_sql("country")}) USING (country) LEFT JOIN ({_canonical_spelling_sql("channel")}) USING (channel)
)"""

CLEAN_TRANSACTIONS = f"""
    SELECT {LINE_COLUMNS}, changed_columns FROM ({flag_duplicate_lines_sql(_REPAIRED_LINES)})
    WHERE transaction_id = repeats_id OR NOT likely
"""

ERASE_CUSTOMERS = f"""
    WITH gone AS (SELECT customer_id FROM ({latest_per_key_sql("customer_feed", "customer_id")}) WHERE erased)
    SELECT l.* REPLACE (if(l.customer_id IN (FROM gone) OR registered_id IN (FROM gone),
                           NULL, l.customer_id) AS customer_id)
    FROM retail_transactions l LEFT JOIN ({_CUSTOMER_ID_REPAIRS}) USING (customer_id)
"""
