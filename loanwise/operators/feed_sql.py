"""Reference SQL (DuckDB dialect) for typing the raw loan feed."""

_WS = (r"[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}"
       r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _int(col: str, typ: str) -> str:
    s = _strip(col)
    return f"CASE WHEN regexp_full_match({s}, '-?[0-9]+') THEN TRY_CAST({s} AS {typ}) END"


def _dec(col: str, p: int, sc: int) -> str:
    s = _strip(col)
    return (f"CASE WHEN regexp_full_match({s}, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
            f"THEN TRY_CAST({s} AS DECIMAL({p}, {sc})) END")


def _date(col: str) -> str:
    s = _strip(col)
    return (f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST(TRY_STRPTIME({s}, '%Y-%m-%d') AS DATE) END")


CONFORM_LOAN_FEED_SQL = f"""
SELECT message_id, sent_at, received_at,
       {_int('loan_id', 'BIGINT')} AS loan_id, loan_name,
       {_int('customer_id', 'BIGINT')} AS customer_id,
       {_dec('loan_amount', 20, 2)} AS loan_amount,
       {_dec('intrest_rate', 5, 2)} AS intrest_rate,
       {_int('loan_terms_month', 'INTEGER')} AS loan_terms_month,
       {_date('disdursment_date')} AS disdursment_date,
       coalesce(loan_status, 'Active') AS loan_status, loan_type, colletral_type
FROM (SELECT DISTINCT * FROM loan_feed)
"""

DUPLICATE_LOAN_IDS_SQL = f"""
SELECT loan_id, CAST(count(*) AS BIGINT) AS messages, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM ({CONFORM_LOAN_FEED_SQL}) GROUP BY loan_id HAVING count(*) >= 2
"""

#: The loan table after the feed is loaded: full records from the newest message, the status from the newest that sent one.
LOAD_LOAN_FEED_SQL = f"""
WITH version AS (
    SELECT c.* EXCLUDE (loan_status), r.loan_status,
           row(coalesce(c.sent_at, c.received_at), c.received_at, c.message_id) AS version
    FROM ({CONFORM_LOAN_FEED_SQL}) c JOIN (SELECT DISTINCT message_id, loan_status FROM loan_feed) r USING (message_id)
    WHERE loan_id IS NOT NULL),
newest AS (
    SELECT * FROM version QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY version DESC) = 1),
status AS (
    SELECT loan_id, loan_status FROM version WHERE loan_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY version DESC) = 1)
SELECT n.loan_id, n.loan_name, n.customer_id, n.loan_amount, n.intrest_rate, n.loan_terms_month, n.disdursment_date,
       CASE WHEN s.loan_id IS NOT NULL THEN s.loan_status WHEN l.loan_id IS NOT NULL THEN l.loan_status ELSE 'Active' END AS loan_status,
       n.loan_type, n.colletral_type
FROM newest n LEFT JOIN status s USING (loan_id) LEFT JOIN loan l USING (loan_id)
UNION ALL
SELECT loan_id, loan_name, customer_id, loan_amount, intrest_rate, loan_terms_month, disdursment_date, loan_status, loan_type, colletral_type
FROM loan WHERE loan_id NOT IN (SELECT loan_id FROM newest)
"""
