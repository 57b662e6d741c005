"""DuckDB statements of what the revenue jobs return, used to test them.

They work from the stored topic directly (JSON functions, base64 and hex
arithmetic), sharing none of the Spark code, so a test comparing the two is
not circular.  Each constant is one complete query over the tables
registered as views under their names.
"""

from __future__ import annotations


def _side(side: str, short: str) -> str:
    path = f"$.payload.{side}"
    return f"""
        parsed AND coalesce(json_type(j, '{path}') = 'OBJECT', false) AS has_{side},
        TRY_CAST(json_extract_string(j, '{path}.id_phieugui') AS BIGINT) AS {short}_id,
        json_extract_string(j, '{path}.ma_khgui') AS {short}_customer,
        json_extract_string(j, '{path}.ngay_nhap_may') AS {short}_text,
        TRY_CAST(json_extract_string(j, '{path}.tong_tien') AS BIGINT) AS {short}_gross,
        coalesce(json_type(j, '{path}.tong_vat') = 'OBJECT', false) AS {short}_has_vat,
        TRY_CAST(json_extract_string(j, '{path}.tong_vat.scale') AS INTEGER) AS {short}_scale,
        json_extract_string(j, '{path}.tong_vat.value') AS {short}_value"""


def _hex_integer(hexed: str) -> str:
    # Two's-complement value of a hex string, as HUGEINT.
    return f"""(list_reduce(list_transform(string_split({hexed}, ''),
                    lambda c: (instr('0123456789ABCDEF', c) - 1)::HUGEINT),
                lambda a, b: a * 16 + b)
          - CASE WHEN instr('89ABCDEF', left({hexed}, 1)) > 0
                 THEN (1::HUGEINT << (4 * length({hexed}))) ELSE 0 END)"""


def _vat(short: str, encoding: str) -> str:
    value, scale = f"{short}_value", f"{short}_scale"
    if encoding == "base64":
        ok = (f"length({value}) > 0 AND regexp_full_match({value}, "
              "'([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')")
        hexed = f"hex(try(from_base64({value})))"
    else:
        ok = f"length({value}) > 0"
        hexed = f"hex(encode({value}))"
    return f"""CASE WHEN {scale} IS NOT NULL AND {ok}
             THEN TRY_CAST({_hex_integer(hexed)}::VARCHAR || 'E' || (-{scale})::VARCHAR
                           AS DECIMAL(38,6)) END"""


def _date(short: str) -> str:
    text = f"{short}_text"
    return f"""CASE WHEN regexp_full_match({text},
                 '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\\.[0-9]{{3}})?')
              AND try_strptime(substr({text}, 1, 10), '%Y-%m-%d') IS NOT NULL
             THEN substr({text}, 1, 10) END"""


def _vat_ok(short: str) -> str:
    return (f"(NOT {short}_has_vat OR ({short}_scale IS NOT NULL AND coalesce(length({short}_value) > 0 "
            f"AND regexp_full_match({short}_value, "
            "'([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?'), false)))")


def judged_records(encoding: str = "base64") -> str:
    """CTEs ``judged`` (one row per non-tombstone record with ``reason``) and
    ``records`` (one row per position, tombstones included)."""
    vat_rule = (f"WHEN (has_before AND NOT {_vat_ok('b')}) OR (has_after AND NOT {_vat_ok('a')}) "
                "THEN 'bad_vat'") if encoding == "base64" else ""
    return f"""
records AS (
    SELECT DISTINCT ON (topic, "partition", "offset")
           topic, "partition", "offset", "timestamp", value
    FROM waybill_changes
), env AS (
    SELECT topic, "partition", "offset", "timestamp", value IS NULL AS tombstone, j,
           coalesce(json_type(j, '$.payload') = 'OBJECT', false) AS parsed
    FROM (SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS j
          FROM records)
), images AS (
    SELECT topic, "partition", "offset", "timestamp", tombstone, parsed,
           CASE WHEN parsed THEN json_extract_string(j, '$.payload.op') END AS op,
           {_side('before', 'b')},
           {_side('after', 'a')}
    FROM env
), decoded AS (
    SELECT *,
           {_date('b')} AS b_date, {_date('a')} AS a_date,
           {_vat('b', encoding)} AS b_vat,
           {_vat('a', encoding)} AS a_vat,
           CASE WHEN has_before AND has_after THEN 'update' WHEN has_after THEN 'insert'
                WHEN has_before THEN 'delete' END AS change_type
    FROM images
), judged AS (
    SELECT *,
           CAST(coalesce(b_gross, 0) AS DECIMAL(38,6)) - coalesce(b_vat, 0) AS b_net,
           CAST(coalesce(a_gross, 0) AS DECIMAL(38,6)) - coalesce(a_vat, 0) AS a_net,
           CASE WHEN NOT parsed THEN 'bad_json'
                WHEN change_type IS NULL THEN 'no_image'
                WHEN op IS NOT NULL AND NOT coalesce((op IN ('c', 'r') AND change_type = 'insert')
                     OR (op = 'u' AND change_type = 'update') OR (op = 'd' AND change_type = 'delete'), false)
                     THEN 'op_mismatch'
                WHEN (has_before AND b_customer IS NULL) OR (has_after AND a_customer IS NULL) THEN 'bad_customer'
                WHEN (has_before AND b_date IS NULL) OR (has_after AND a_date IS NULL) THEN 'bad_date'
                {vat_rule}
           END AS reason
    FROM decoded WHERE NOT tombstone
)"""


def deltas(encoding: str = "base64", updates: str = "retract_and_add") -> str:
    """CTE chain ending in ``deltas`` (the signed rows)."""
    if updates == "retract_and_add":
        before_filter, after_weight = "has_before", "1"
    else:
        before_filter, after_weight = "has_before AND NOT has_after", \
            "CASE WHEN has_before THEN 0 ELSE 1 END"
    return f"""WITH {judged_records(encoding)},
deltas AS (
    SELECT b_customer AS customer_id, b_date AS entry_date, -1 AS weight,
           CAST(-b_net AS DECIMAL(38,6)) AS net, "timestamp", "partition", "offset"
    FROM judged WHERE reason IS NULL AND {before_filter}
    UNION ALL
    SELECT a_customer, a_date, {after_weight}, CAST(a_net AS DECIMAL(38,6)), "timestamp", "partition", "offset"
    FROM judged WHERE reason IS NULL AND has_after
)
"""


def _report(offset_seconds: int = 0, encoding: str = "base64", updates: str = "retract_and_add") -> str:
    start = (f"to_timestamp(floor((epoch(\"timestamp\") + {offset_seconds}) / 86400) * 86400 "
             f"- {offset_seconds})")
    return deltas(encoding, updates) + f"""
SELECT window_start, window_start + INTERVAL 1 DAY AS window_end, customer_id, entry_date,
       CAST(sum(weight) AS BIGINT) AS shipment_count, CAST(sum(net) AS DECIMAL(38,6)) AS net_revenue
FROM (SELECT *, {start} AS window_start FROM deltas)
GROUP BY window_start, customer_id, entry_date
"""


CDC_SIGNED_DELTAS = deltas() + """
SELECT customer_id, entry_date, CAST(weight AS INTEGER) AS weight, net, "timestamp", "partition", "offset"
FROM deltas
"""

CDC_REVENUE_REPORT = _report()

CDC_REVENUE_REPORT_LOCAL_DAYS = _report(offset_seconds=7 * 3600)

CDC_REVENUE_REPORT_COMPAT = _report(encoding="raw", updates="after_only")

CDC_CUSTOMER_DAILY_TOTALS = deltas() + """
SELECT customer_id, entry_date, CAST(sum(weight) AS BIGINT) AS shipment_count,
       CAST(sum(net) AS DECIMAL(38,6)) AS net_revenue
FROM deltas GROUP BY customer_id, entry_date
"""

CDC_REJECTS = f"""WITH {judged_records()}
SELECT "partition", "offset", "timestamp", reason FROM judged WHERE reason IS NOT NULL
"""

CDC_PARSE_ENVELOPE = f"""WITH {judged_records()}
SELECT "partition", "offset", "timestamp", parsed, op,
       CASE WHEN parsed THEN has_before END AS has_before,
       CASE WHEN has_before THEN b_customer END AS before_customer,
       CASE WHEN has_before THEN b_text END AS before_entry_text,
       CASE WHEN has_before THEN b_gross END AS before_gross,
       CASE WHEN has_before THEN b_scale END AS before_vat_scale,
       CASE WHEN has_before THEN b_value END AS before_vat_value,
       CASE WHEN parsed THEN has_after END AS has_after,
       CASE WHEN has_after THEN a_customer END AS after_customer,
       CASE WHEN has_after THEN a_text END AS after_entry_text,
       CASE WHEN has_after THEN a_gross END AS after_gross,
       CASE WHEN has_after THEN a_scale END AS after_vat_scale,
       CASE WHEN has_after THEN a_value END AS after_vat_value
FROM judged
"""

CDC_CLASSIFY_CHANGES = f"""WITH {judged_records()}
SELECT "partition", "offset", "timestamp", op, change_type,
       coalesce(op IS NULL OR (op IN ('c', 'r') AND change_type = 'insert')
                OR (op = 'u' AND change_type = 'update') OR (op = 'd' AND change_type = 'delete'), false)
           AS op_agrees
FROM judged WHERE parsed
"""

CDC_DECODE_DECIMALS = f"""WITH {judged_records()}
SELECT "partition", "offset", 'before' AS side, b_scale AS scale, b_value AS value, b_vat AS vat
FROM judged WHERE parsed AND has_before AND b_has_vat
UNION ALL
SELECT "partition", "offset", 'after', a_scale, a_value, a_vat
FROM judged WHERE parsed AND has_after AND a_has_vat
"""

CDC_KEY_CHANGES = f"""WITH {judged_records()}
SELECT "partition", "offset", "timestamp", a_id AS shipment_id,
       b_customer AS old_customer_id, a_customer AS new_customer_id,
       b_date AS old_entry_date, a_date AS new_entry_date
FROM judged
WHERE reason IS NULL AND change_type = 'update' AND (b_customer <> a_customer OR b_date <> a_date)
"""

CDC_AMOUNT_CHANGES = f"""WITH {judged_records()}
SELECT "partition", "offset", "timestamp", a_id AS shipment_id,
       CAST(b_net AS DECIMAL(38,6)) AS old_net, CAST(a_net AS DECIMAL(38,6)) AS new_net,
       CAST(a_net - b_net AS DECIMAL(38,6)) AS change
FROM judged
WHERE reason IS NULL AND change_type = 'update' AND b_net <> a_net
"""

LATEST_RECORDS = f"""WITH {judged_records()},
accepted AS (
    SELECT *, CASE WHEN change_type = 'delete' THEN b_id ELSE a_id END AS shipment_id
    FROM judged WHERE reason IS NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY "offset" DESC, "partition" DESC) AS rn,
           count(*) OVER (PARTITION BY shipment_id) AS changes
    FROM accepted WHERE shipment_id IS NOT NULL
)"""

CDC_CURRENT_SHIPMENTS = LATEST_RECORDS + """
SELECT shipment_id, a_customer AS customer_id, a_date AS entry_date,
       coalesce(a_gross, 0) AS gross, CAST(coalesce(a_vat, 0) AS DECIMAL(38,6)) AS vat,
       CAST(a_net AS DECIMAL(38,6)) AS net, "offset" AS last_offset, "timestamp" AS last_timestamp,
       CAST(changes AS BIGINT) AS changes
FROM ranked WHERE rn = 1 AND change_type <> 'delete'
"""

CDC_REVENUE_AUDIT = LATEST_RECORDS + f""",
charges AS (
    SELECT ranked.*, TRY_CAST(json_extract_string(j, '$.payload.after.tong_cuoc_vnd.scale') AS INTEGER) AS f_scale,
           json_extract_string(j, '$.payload.after.tong_cuoc_vnd.value') AS f_value,
           coalesce(TRY_CAST(json_extract_string(j, '$.payload.after.phu_phi') AS BIGINT), 0) AS surcharge
    FROM ranked JOIN env USING (topic, "partition", "offset") WHERE rn = 1 AND change_type <> 'delete'
), charged AS (
    SELECT *, CAST({_vat('f', 'base64')} + surcharge AS DECIMAL(38,6)) AS charge FROM charges
)
SELECT shipment_id, a_customer AS customer_id, a_date AS entry_date, coalesce(a_gross, 0) AS gross,
       CAST(coalesce(a_vat, 0) AS DECIMAL(38,6)) AS vat, CAST(a_net AS DECIMAL(38,6)) AS net, charge,
       NOT a_has_vat AS vat_missing, CAST(a_net - charge AS DECIMAL(38,6)) AS overstated
FROM charged WHERE charge IS NULL OR a_net <> charge
"""

CDC_SHIPMENT_HISTORY = f"""WITH {judged_records()},
replayed AS (
    SELECT CASE WHEN change_type = 'delete' THEN b_id ELSE a_id END AS shipment_id, "offset", "timestamp",
           CASE WHEN change_type = 'delete' THEN 'deleted'
                ELSE concat_ws(chr(31), a_customer, a_date, coalesce(a_gross, 0), coalesce(a_vat, 0), a_net) END AS state,
           a_customer, a_date, a_gross, a_vat, a_net
    FROM judged WHERE reason IS NULL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY "offset") AS n
    FROM replayed WHERE shipment_id IS NOT NULL
), begun AS (
    SELECT r.* FROM numbered r LEFT JOIN numbered p ON p.shipment_id = r.shipment_id AND p.n = r.n - 1
    WHERE r.state <> 'deleted' AND (p.state IS NULL OR p.state <> r.state)
), ended AS (
    SELECT b.shipment_id, b.n, min(l.n) AS end_n
    FROM begun b JOIN numbered l ON l.shipment_id = b.shipment_id AND l.n > b.n AND l.state <> b.state
    GROUP BY ALL
)
SELECT b.shipment_id, CAST(row_number() OVER (PARTITION BY b.shipment_id ORDER BY b.n) AS INTEGER) AS version,
       b.a_customer AS customer_id, b.a_date AS entry_date, coalesce(b.a_gross, 0) AS gross,
       CAST(coalesce(b.a_vat, 0) AS DECIMAL(38,6)) AS vat, CAST(b.a_net AS DECIMAL(38,6)) AS net,
       b."offset" AS from_offset, b."timestamp" AS valid_from, l."offset" AS to_offset, l."timestamp" AS valid_to
FROM begun b LEFT JOIN ended e ON e.shipment_id = b.shipment_id AND e.n = b.n
LEFT JOIN numbered l ON l.shipment_id = e.shipment_id AND l.n = e.end_n
"""

CDC_REPORT_RECONCILIATION = f"""
SELECT customer_id, entry_date, coalesce(r.n, 0) AS reported_count, coalesce(c.n, 0) AS current_count,
       coalesce(r.n, 0) - coalesce(c.n, 0) AS count_drift,
       coalesce(r.net, 0) AS reported_revenue, coalesce(c.net, 0) AS current_revenue,
       coalesce(r.net, 0) - coalesce(c.net, 0) AS revenue_drift
FROM (SELECT customer_id, entry_date, shipment_count AS n, net_revenue AS net FROM ({CDC_CUSTOMER_DAILY_TOTALS})) r
FULL JOIN (SELECT customer_id, entry_date, count(*) AS n, sum(net) AS net
           FROM ({CDC_CURRENT_SHIPMENTS}) GROUP BY ALL) c USING (customer_id, entry_date)
WHERE coalesce(r.n, 0) <> coalesce(c.n, 0) OR coalesce(r.net, 0) <> coalesce(c.net, 0)
"""

CUSTOMER_RETENTION = f"""WITH shipped AS (
    SELECT customer_id, left(entry_date, 7) AS active_month, net FROM ({CDC_CURRENT_SHIPMENTS})
), firsts AS (
    SELECT customer_id, min(active_month) AS cohort_month FROM shipped GROUP BY ALL
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY ALL
)
SELECT cohort_month, active_month,
       CAST(date_diff('month', CAST(cohort_month || '-01' AS DATE), CAST(active_month || '-01' AS DATE)) AS INTEGER)
           AS months_since,
       cohort_size, count(DISTINCT customer_id) AS customers, count(*) AS shipments, sum(net) AS net_revenue
FROM shipped JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY ALL
"""

CDC_OP_MIX_DAILY = f"""WITH {judged_records()},
kinds AS (
    SELECT "timestamp", 'tombstone' AS kind FROM records WHERE value IS NULL
    UNION ALL
    SELECT "timestamp", CASE WHEN reason IS NOT NULL THEN 'rejected' ELSE change_type END FROM judged
)
SELECT to_timestamp(floor(epoch("timestamp") / 86400) * 86400) AS window_start,
       to_timestamp(floor(epoch("timestamp") / 86400) * 86400) + INTERVAL 1 DAY AS window_end,
       kind, CAST(count(*) AS BIGINT) AS records
FROM kinds GROUP BY 1, 2, 3
"""

TOP_CUSTOMERS_BY_REVENUE = deltas() + """,
totals AS (
    SELECT customer_id, CAST(sum(weight) AS BIGINT) AS shipment_count,
           CAST(sum(net) AS DECIMAL(38,6)) AS net_revenue
    FROM deltas GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC, customer_id) AS INTEGER) AS rank,
       customer_id, shipment_count, net_revenue
FROM totals ORDER BY net_revenue DESC, customer_id LIMIT 20
"""

CUSTOMER_MONTHLY_REVENUE = deltas() + """
SELECT customer_id, substr(entry_date, 1, 7) AS entry_month, CAST(sum(weight) AS BIGINT) AS shipment_count,
       CAST(sum(net) AS DECIMAL(38,6)) AS net_revenue
FROM deltas GROUP BY customer_id, substr(entry_date, 1, 7)
"""

DAILY_REVENUE_TOTALS = deltas() + """,
daily AS (
    SELECT customer_id, entry_date, sum(weight) AS shipment_count, sum(net) AS net_revenue
    FROM deltas GROUP BY customer_id, entry_date
)
SELECT entry_date, CAST(count(*) AS BIGINT) AS customers, CAST(sum(shipment_count) AS BIGINT) AS shipment_count,
       CAST(sum(net_revenue) AS DECIMAL(38,6)) AS net_revenue
FROM daily GROUP BY entry_date
"""

CDC_RESENT_MESSAGES = """WITH positions AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
    FROM waybill_changes WHERE value IS NOT NULL
)
SELECT sha256(value) AS value_sha256, CAST(count(*) AS BIGINT) AS copies,
       arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM positions GROUP BY value HAVING count(*) >= 2
"""

CDC_LATE_RECORDS = """WITH positions AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp"
    FROM waybill_changes
), scanned AS (
    SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_timestamp
    FROM positions
)
SELECT "partition", "offset", "timestamp", max_earlier_timestamp,
       CAST(epoch_us(max_earlier_timestamp) - epoch_us("timestamp") AS BIGINT) AS lateness_micros
FROM scanned WHERE epoch_us(max_earlier_timestamp) - epoch_us("timestamp") > 300000000
"""

TOPIC_PARTITION_OFFSETS = """WITH positions AS (
    SELECT topic, "partition", "offset", count(*) AS n, bool_or(value IS NULL) AS is_null,
           min("timestamp") AS ts
    FROM waybill_changes GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition", CAST(count(*) AS BIGINT) AS records, min("offset") AS min_offset,
       max("offset") AS max_offset, CAST(max("offset") - min("offset") + 1 - count(*) AS BIGINT) AS missing_offsets,
       CAST(sum(n) - count(*) AS BIGINT) AS replayed_rows,
       CAST(count(*) FILTER (WHERE is_null) AS BIGINT) AS null_values,
       min(ts) AS first_timestamp, max(ts) AS last_timestamp
FROM positions GROUP BY topic, "partition"
"""

SOURCE_KAFKA = """SELECT DISTINCT ON (topic, "partition", "offset")
       key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM waybill_changes
"""

EXPORT_UPSERT_STATEMENTS = deltas() + """,
totals AS (
    SELECT customer_id, entry_date, CAST(sum(weight) AS BIGINT) AS n, CAST(sum(net) AS DECIMAL(38,6)) AS r
    FROM deltas GROUP BY customer_id, entry_date
)
SELECT customer_id, entry_date,
       'INSERT INTO revenue_report (customer_id, entry_date, shipment_count, net_revenue) VALUES ('''
       || replace(customer_id, '''', '''''') || ''', ''' || entry_date || ''', ' || n::VARCHAR || ', '
       || r::VARCHAR || ') ON CONFLICT (customer_id, entry_date) DO UPDATE SET '
       || 'shipment_count = revenue_report.shipment_count + EXCLUDED.shipment_count, '
       || 'net_revenue = revenue_report.net_revenue + EXCLUDED.net_revenue' AS statement
FROM totals
"""

SINK_ADDITIVE_UPSERT = deltas() + """,
totals AS (
    SELECT customer_id, CAST(entry_date AS DATE) AS entry_date, sum(weight) AS n, sum(net) AS r
    FROM deltas GROUP BY customer_id, entry_date
)
SELECT coalesce(l.customer_id, t.customer_id) AS customer_id, coalesce(l.entry_date, t.entry_date) AS entry_date,
       CAST(CASE WHEN l.customer_id IS NULL THEN t.n WHEN t.customer_id IS NULL THEN l.shipment_count
                 ELSE l.shipment_count + t.n END AS BIGINT) AS shipment_count,
       CAST(CASE WHEN l.customer_id IS NULL THEN t.r WHEN t.customer_id IS NULL THEN l.net_revenue
                 ELSE l.net_revenue + t.r END AS DECIMAL(38,6)) AS net_revenue
FROM (SELECT DISTINCT customer_id, entry_date, shipment_count, net_revenue FROM revenue_ledger) l
FULL OUTER JOIN totals t ON l.customer_id = t.customer_id AND l.entry_date = t.entry_date
"""

CDC_REPORT_TO_DATABASE = SINK_ADDITIVE_UPSERT.replace(
    "FROM deltas GROUP BY customer_id, entry_date\n)",
    "FROM deltas WHERE length(customer_id) <= 36 GROUP BY customer_id, entry_date\n)")

CUSTOMER_CODE_ANOMALIES = deltas() + """,
codes AS (
    SELECT customer_id, CAST(count(*) AS BIGINT) AS signed_rows, CAST(sum(weight) AS BIGINT) AS shipment_count,
           CAST(sum(net) AS DECIMAL(38,6)) AS net_revenue
    FROM deltas GROUP BY customer_id
), flagged AS (
    SELECT *, concat_ws(',',
               CASE WHEN customer_id <> trim(customer_id) THEN 'padded' END,
               CASE WHEN customer_id <> upper(customer_id) THEN 'lower_case' END,
               CASE WHEN contains(customer_id, '''') THEN 'quote' END,
               CASE WHEN length(customer_id) > 36 THEN 'too_long' END) AS issues
    FROM codes
)
SELECT customer_id, upper(trim(customer_id)) AS canonical_id, issues, signed_rows, shipment_count, net_revenue
FROM flagged WHERE issues <> ''
"""

# The topic in numbered files, replayed by the watermark's rule: what a file brings for a day is late
# if an earlier file had a usable record five minutes or more past that day's end.
ARRIVALS = deltas().replace("FROM waybill_changes", "FROM topic_files") + """,
arrived AS (
    SELECT d.*, f.file_no, date_trunc('day', d."timestamp") AS window_start,
           date_trunc('day', d."timestamp") + INTERVAL 1 DAY AS window_end
    FROM deltas d JOIN (SELECT DISTINCT file_no, "partition", "offset" FROM topic_files) f USING ("partition", "offset")
), marks AS (
    SELECT file_no, max(newest) OVER (ORDER BY file_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    - INTERVAL 5 MINUTE AS mark, max(newest) OVER () - INTERVAL 5 MINUTE AS last_mark
    FROM (SELECT file_no, max("timestamp") AS newest FROM arrived GROUP BY file_no)
), placed AS (
    SELECT a.*, coalesce(window_end <= mark, false) AS late, window_end <= last_mark AS closed
    FROM arrived a JOIN marks USING (file_no)
)
"""

_SUMS = """CAST(sum(weight) AS BIGINT) AS shipment_count, CAST(sum(net) AS DECIMAL(38,6)) AS net_revenue FROM placed """
_WINDOW = "window_start, window_end, customer_id, entry_date"

CDC_REVENUE_REPORT_UPDATE_MODE = f"{ARRIVALS} SELECT {_WINDOW}, {_SUMS} WHERE NOT late GROUP BY {_WINDOW}"

CDC_REVENUE_REPORT_APPEND_MODE = f"{ARRIVALS} SELECT {_WINDOW}, {_SUMS} WHERE NOT late AND closed GROUP BY {_WINDOW}"

CDC_WINDOW_CORRECTIONS = f"{ARRIVALS} SELECT file_no, {_WINDOW}, {_SUMS} WHERE late GROUP BY file_no, {_WINDOW}"

MONTHLY_RESTATEMENTS = deltas() + """,
dated AS (SELECT left(entry_date, 7) AS entry_month, CAST(date_trunc('month', "timestamp") AS DATE) AS month, weight, net FROM deltas),
months AS (
    SELECT entry_month, unnest(generate_series(min(month), (SELECT max(month) FROM dated), INTERVAL 1 MONTH)) AS month
    FROM dated GROUP BY entry_month
), known AS (
    SELECT m.entry_month, m.month, sum(d.weight) AS n, sum(d.net) AS net,
           coalesce(sum(d.net) FILTER (d.month = m.month), 0) AS change
    FROM months m JOIN dated d ON d.entry_month = m.entry_month AND d.month <= m.month GROUP BY ALL
)
SELECT entry_month, strftime(month, '%Y-%m') AS as_of_month, CAST(n AS BIGINT) AS shipment_count,
       CAST(net AS DECIMAL(38,6)) AS net_revenue, CAST(change AS DECIMAL(38,6)) AS revenue_change
FROM known
"""

CDC_DRIFT_CAUSES = f"""WITH {judged_records()},
replayed AS (
    SELECT *, CASE WHEN change_type = 'delete' THEN b_id ELSE a_id END AS shipment_id FROM judged WHERE reason IS NULL
), followed AS (
    SELECT r.*, lag("offset") OVER w AS previous_offset, coalesce(lag(has_after) OVER w, false) AS has_left,
           lag(a_customer) OVER w AS l_customer, lag(a_date) OVER w AS l_date, lag(a_net) OVER w AS l_net
    FROM replayed r WHERE shipment_id IS NOT NULL WINDOW w AS (PARTITION BY shipment_id ORDER BY "offset", "partition")
)
SELECT "partition", "offset", "timestamp", shipment_id, previous_offset,
       CASE WHEN has_left THEN l_customer END AS left_customer_id, CASE WHEN has_left THEN l_date END AS left_entry_date,
       CASE WHEN has_left THEN CAST(l_net AS DECIMAL(38,6)) END AS left_net,
       CASE WHEN has_before THEN b_customer END AS before_customer_id, CASE WHEN has_before THEN b_date END AS before_entry_date,
       CASE WHEN has_before THEN CAST(b_net AS DECIMAL(38,6)) END AS before_net
FROM followed
WHERE has_left <> has_before OR (has_left AND (l_customer <> b_customer OR l_date <> b_date OR l_net <> b_net))
"""

CDC_FIELD_PROFILE = f"""WITH {judged_records()},
pictured AS (
    SELECT "partition", "offset", "timestamp", side, json_extract(j, '$.payload.' || side) AS image
    FROM env, (VALUES ('before'), ('after')) s(side)
    WHERE parsed AND json_type(j, '$.payload.' || side) = 'OBJECT'
), fields AS (
    SELECT "partition", "offset", side, "timestamp", unnest(json_keys(image)) AS field, image FROM pictured
), typed AS (
    SELECT DISTINCT "partition", "offset", side, "timestamp", field,
           CASE json_type(json_extract(image, '$."' || field || '"'))
                WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
    FROM fields
)
SELECT field, json_type, count(*) AS images, (SELECT count(*) FROM pictured) AS all_images,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM typed GROUP BY field, json_type
"""
