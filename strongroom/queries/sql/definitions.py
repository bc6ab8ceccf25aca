"""CTEs shared by the SQL statements. Each CTE may reference those defined before it."""

from __future__ import annotations


def _trim_sql(column: str) -> str:
    whitespace = r"[\t-\r\x{85}\p{Z}]"
    return f"regexp_replace({column}, '^{whitespace}+|{whitespace}+$', '', 'g')"


def _normalize_code_sql(column: str) -> str:
    return f"upper({_trim_sql(column)}) AS {column}"


def _guarded_cast_sql(column: str, pattern: str, cast_template: str) -> str:
    trimmed = _trim_sql(column)
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN {cast_template.format(trimmed)} END AS {column}"


def _parse_date_sql(column: str) -> str:
    return _guarded_cast_sql(
        column, r"\d{1,2}/\d{1,2}/\d{4}", "try_strptime({}, '%m/%d/%Y')::DATE"
    )


def _parse_timestamp_sql(column: str) -> str:
    pattern = r"\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}"
    return _guarded_cast_sql(column, pattern, "try_strptime({}, '%Y-%m-%dT%H:%M:%S')")


def _parse_integer_sql(column: str) -> str:
    return _guarded_cast_sql(column, r"[+-]?\d+", "try_cast({} AS BIGINT)")


def _parse_amount_sql(column: str) -> str:
    return _guarded_cast_sql(
        column,
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
        "try_cast({} AS DECIMAL(38, 9))",
    )


_COLUMNS = {
    "customers": "customer_id, customer_name, email, phone, created_date, country",
    "orders": "order_id, customer_id, order_date, order_status, order_total, source_updated_at",
    "order_items": "order_item_id, order_id, product_id, product_name, quantity, unit_price",
    "payments": "payment_id, order_id, payment_date, payment_method, amount, payment_status",
    "returns": "return_id, order_id, return_date, reason, refund_amount",
    "pdf_manifest": "file_name, order_id, document_type, created_date",
}
_CLEANING_EXPRESSIONS = {
    "customers": [
        f"{_trim_sql('email')} AS email",
        _parse_date_sql("created_date"),
        _normalize_code_sql("country"),
    ],
    "orders": [
        _parse_date_sql("order_date"),
        _normalize_code_sql("order_status"),
        _parse_amount_sql("order_total"),
        _parse_timestamp_sql("source_updated_at"),
    ],
    "order_items": [_parse_integer_sql("quantity"), _parse_amount_sql("unit_price")],
    "payments": [
        _parse_date_sql("payment_date"),
        _normalize_code_sql("payment_method"),
        _parse_amount_sql("amount"),
        _normalize_code_sql("payment_status"),
    ],
    "returns": [_parse_date_sql("return_date"), _parse_amount_sql("refund_amount")],
    "pdf_manifest": [
        _normalize_code_sql("document_type"),
        _parse_date_sql("created_date"),
    ],
}
_MANDATORY_COLUMNS = {
    "customers": "customer_id, customer_name",
    "orders": "order_id, customer_id, order_date, order_status",
    "order_items": "order_item_id, order_id, product_id, quantity, unit_price",
    "payments": "payment_id, order_id, amount",
    "returns": "return_id, order_id",
    "pdf_manifest": "file_name, order_id",
}
_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",][^,]*|),'


def _deduplicate_sql(entity: str, source: str, per_load: bool = False) -> str:
    key, *non_key_columns = _COLUMNS[entity].split(", ")
    sort_columns = [
        "ingest_date",
        *(["source_updated_at"] if entity == "orders" else []),
        *non_key_columns,
    ]
    return f"""
        SELECT * FROM {source} WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {key}{", ingest_date" if per_load else ""}
            ORDER BY {", ".join(f"{column} DESC NULLS LAST" for column in sort_columns)}) = 1
    """


def _build_entity_ctes(entity: str) -> dict[str, str]:
    """Build an entity's CTEs: cleaned, curated, curated before the latest load, and merged with the delivery."""
    cleaned_select = f"SELECT * REPLACE ({', '.join(_CLEANING_EXPRESSIONS[entity])})"
    key = _COLUMNS[entity].split(", ")[0]
    fields = ", ".join(
        f"fields[{position}] AS {name}"
        for position, name in enumerate(_COLUMNS[entity].split(", "), 1)
    )
    max_ingest_date = f"(SELECT max(ingest_date) FROM raw_{entity})"
    return {
        f"cleaned_{entity}": f"{cleaned_select} FROM raw_{entity}",
        f"curated_{entity}": _deduplicate_sql(entity, f"cleaned_{entity}"),
        f"earlier_{entity}": _deduplicate_sql(
            entity, f"(FROM cleaned_{entity} WHERE ingest_date < {max_ingest_date})"
        ),
        f"refusals_of_{entity}": f"FROM raw_{entity} WHERE ingest_date = {max_ingest_date} AND {key} IS NULL",
        f"upserted_{entity}": f"""
            SELECT * EXCLUDE (ingest_date),
                   if(ingest_date = {max_ingest_date}, TIMESTAMP '2024-07-01', ingest_date::TIMESTAMP) AS _curated_at
            FROM (FROM curated_{entity} WHERE NOT EXISTS (FROM refusals_of_{entity})
                  UNION ALL FROM earlier_{entity} WHERE EXISTS (FROM refusals_of_{entity}))
        """,
        f"delivered_{entity}": f"""
            {cleaned_select} FROM (SELECT {fields}, DATE '9999-12-31' AS ingest_date
                            FROM accepted_lines WHERE table_name = '{entity}')
        """,
        f"merged_{entity}": _deduplicate_sql(
            entity, f"(FROM cleaned_{entity} UNION ALL FROM delivered_{entity})"
        ),
    }


def _failures(stage: str) -> str:
    def format_amount(amount: str) -> str:
        return f"rtrim(rtrim(({amount})::DECIMAL(38, 9)::VARCHAR, '0'), '.')"

    null_checks = (
        f"""SELECT '{entity}', 'null_mandatory_field', {fields.split(", ")[0]},
                   'one or more mandatory fields ({fields}) is NULL'
            FROM {stage}_{entity} WHERE {fields.replace(",", " IS NULL OR")} IS NULL"""
        for entity, fields in _MANDATORY_COLUMNS.items()
    )
    return f"""
        SELECT 'orders' AS table_name, 'invalid_customer_fk' AS rule_name, order_id AS record_id,
               'customer_id ' || coalesce(customer_id, 'NULL') || ' not found in customers' AS reason
        FROM {stage}_orders ANTI JOIN {stage}_customers USING (customer_id)
        UNION ALL
        SELECT 'orders', 'order_total_mismatch', order_id,
               'order_total=' || {format_amount("order_total")} || ' vs items_sum=' || {format_amount("worth")}
        FROM (SELECT *, (SELECT coalesce(sum(quantity * unit_price), 0) FROM {stage}_order_items AS line
                         WHERE line.order_id = judged.order_id) AS worth
              FROM {stage}_orders AS judged)
        WHERE order_total NOT BETWEEN worth - 1 AND worth + 1
        UNION ALL
        SELECT 'payments', 'amount_mismatch', payment_id,
               'amount=' || {format_amount("amount")} || ' vs order_total=' || {format_amount("order_total")}
        FROM {stage}_payments JOIN {stage}_orders USING (order_id)
        WHERE amount NOT BETWEEN order_total - 1 AND order_total + 1
        UNION ALL
        SELECT 'pdf_manifest', 'orphan_pdf', order_id, 'PDF references an order_id not present in curated.orders'
        FROM {stage}_pdf_manifest ANTI JOIN {stage}_orders USING (order_id)
        UNION ALL {" UNION ALL ".join(null_checks)}
    """


def _union_entities_sql(template: str) -> str:
    return " UNION ALL ".join(
        template.format(entity=entity, key=columns.split(", ")[0], columns=columns)
        for entity, columns in _COLUMNS.items()
    )


def _rows_as_text_sql(stage: str) -> str:
    """Build SQL that unions all entities into a common schema, with each row's values as a list of strings."""
    return _union_entities_sql(
        f"""SELECT '{{entity}}' AS table_name, {{key}} AS record_id, ingest_date,
                   string_split('{{columns}}', ', ') AS names,
                   list_value(UNPACK(COLUMNS(* EXCLUDE (ingest_date))::VARCHAR)) AS cells
            FROM {stage}_{{entity}}"""
    )


SHARED_CTES = {
    "entities": _union_entities_sql(
        "SELECT '{entity}' AS table_name, string_split('{columns}', ', ') AS names"
    ),
    "split_lines": f"""
        SELECT *, line_no <> 1 AND line <> '' AS is_record,
               [CASE WHEN piece LIKE '"%' THEN replace(piece[2:-3], '""', '"') ELSE nullif(piece[:-2], '') END
                FOR piece IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN}')] AS fields,
               regexp_full_match(line || ',', '({_CSV_FIELD_PATTERN})*') AND len(fields) = len(names) AS is_sound
        FROM landing_csv_lines JOIN entities ON starts_with(path, 'landing/csv/' || table_name || '/')
    """,
    "file_verdicts": """
        SELECT path, table_name,
               count(*) FILTER (is_record) AS records,
               count(*) FILTER (is_record AND NOT is_sound) AS malformed_lines,
               count(*) FILTER (is_record AND is_sound AND fields[1] IS NULL) AS null_key_lines,
               min(line_no) FILTER (is_record AND (NOT is_sound OR fields[1] IS NULL)) AS first_bad_line,
               bool_or(line_no = 1 AND lower(replace(regexp_replace(line, '^' || chr(65279), ''), '"', ''))
                                       = array_to_string(names, ',')) AS header_matches,
               CASE WHEN malformed_lines > 0 THEN 'MALFORMED' WHEN null_key_lines > 0 THEN 'NULL_KEY'
                    ELSE 'ACCEPTED' END AS verdict
        FROM split_lines GROUP BY path, table_name
    """,
    "loaded_lines": """
        FROM split_lines WHERE is_record AND path IN (SELECT path FROM file_verdicts WHERE verdict <> 'MALFORMED')
    """,
    "complete_delivery": """
        SELECT count(DISTINCT table_name) AS kinds FROM file_verdicts WHERE verdict = 'ACCEPTED' HAVING kinds = 6
    """,
    "accepted_lines": """
        FROM loaded_lines
        WHERE path IN (SELECT path FROM file_verdicts WHERE verdict = 'ACCEPTED') AND EXISTS (FROM complete_delivery)
    """,
    **{
        name: definition
        for entity in _COLUMNS
        for name, definition in _build_entity_ctes(entity).items()
    },
    "order_winners": _deduplicate_sql("orders", "cleaned_orders", per_load=True),
    **{
        f"{stage}_failures": _failures(stage)
        for stage in ("curated", "earlier", "merged")
    },
    "logged_failures": """
        SELECT *, 'run-1' AS run_id, TIMESTAMP '2024-07-01' AS checked_at
        FROM merged_failures WHERE EXISTS (FROM complete_delivery)
    """,
    **{
        f"all_{stage}": _rows_as_text_sql(stage)
        for stage in ("raw", "cleaned", "curated", "earlier")
    },
    "order_details": """
        SELECT 'order_items' AS table_name, order_item_id AS record_id, order_id, NULL::DATE AS day,
               quantity * unit_price AS worth FROM curated_order_items
        UNION ALL SELECT 'payments', payment_id, order_id, payment_date, amount FROM curated_payments
        UNION ALL SELECT 'returns', return_id, order_id, return_date, refund_amount FROM curated_returns
    """,
    "landed_pdfs": """
        SELECT *, string_split(path, '/')[-1] AS file_name FROM landing_objects WHERE path LIKE 'landing/pdfs/%.pdf'
    """,
    "new_pdfs": """
        SELECT file_name, min(path) AS path FROM landed_pdfs
        WHERE file_name NOT IN (SELECT file_name FROM pdf_index WHERE status = 'VALID') GROUP BY file_name
    """,
    "stored_documents": """
        FROM pdf_index WHERE status = 'VALID'
        QUALIFY row_number() OVER (
            PARTITION BY file_name ORDER BY processed_at DESC, archive_path DESC, order_id DESC) = 1
    """,
    "documented_orders": """
        SELECT *, coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS period,
               (SELECT count(*) FROM stored_documents AS held WHERE held.order_id = owner.order_id) AS documents
        FROM curated_orders AS owner
    """,
    "reconciled_index": """
        SELECT * REPLACE (
            if(status = 'ORPHAN' AND order_id IN (SELECT order_id FROM curated_orders), 'VALID', status) AS status)
        FROM pdf_index
    """,
    "weekly_failures": """
        SELECT *, checked_at::DATE - dayofweek(checked_at::DATE)::INTEGER AS week FROM dq_failures
    """,
    "this_week": """
        SELECT DATE '2024-06-30' AS week_ending, table_name, rule_name, count(*) AS failure_count
        FROM weekly_failures WHERE week >= DATE '2024-06-23' GROUP BY ALL
    """,
    "announced_names": r"""
        SELECT file_name, order_id,
               nullif(regexp_extract(file_name, '^invoice_(O\p{Nd}+)_\p{Nd}{8}\.pdf$', 1), '') AS name_order_id,
               if(name_order_id IS NULL, NULL, file_name[-12:-5]) AS name_date
        FROM raw_pdf_manifest
    """,
}
