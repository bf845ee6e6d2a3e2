"""DuckDB SQL that computes the expected results of the banking queries."""

from streamtables.plans.colours.expected_sql import USER_COLOURS

_VALIDATION_CTES = r"""
objects AS (
    SELECT *, CASE WHEN json_valid(rec_value) THEN rec_value::JSON END AS body
    FROM (SELECT DISTINCT * FROM transaction_log)
),
fields AS (
    SELECT *,
           CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN body ->> '$.name' END AS payer,
           CASE WHEN json_type(body, '$.amount') = 'BOOLEAN'
                    THEN ((body ->> '$.amount') = 'true')::BIGINT
                WHEN regexp_full_match(body ->> '$.amount', '[+-]?\d+(\.\d*)?')
                    THEN trunc((body ->> '$.amount')::DECIMAL(38, 10))::BIGINT
                ELSE 0 END AS amount,
           CASE WHEN regexp_full_match(
                    body ->> '$.time', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?Z')
                THEN try_cast(rtrim((body ->> '$.time')[:23], 'Z') AS TIMESTAMP) END AS made_at
    FROM objects
),
checked AS (
    SELECT *,
           CASE WHEN rec_key IS NULL THEN 'null_key'
                WHEN rec_value IS NULL THEN 'null_value'
                WHEN body IS NULL OR json_type(body) <> 'OBJECT' THEN 'not_json_object'
                WHEN NOT json_exists(body, '$.amount') THEN 'no_amount'
                WHEN NOT json_exists(body, '$.time') THEN 'no_time'
                WHEN made_at IS NULL THEN 'bad_time' END AS reason
    FROM fields
),
valid AS (
    SELECT seq, ts, rec_key AS account, payer, amount, made_at FROM checked WHERE reason IS NULL
)"""

_ISO_TIMESTAMP_TEMPLATE = "replace(strftime({}, '%Y-%m-%dT%H:%M:%S.%gZ'), '.000Z', 'Z')"

# Each transaction with its preceding balance, declining withdrawals that would overdraw.
_GUARDED_STEPS = f"""
WITH {_VALIDATION_CTES},
histories AS (
    SELECT *, list(amount) OVER (
        PARTITION BY account ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS earlier
    FROM valid
)
SELECT seq, account, amount,
       list_reduce(
           coalesce(earlier, []), lambda held, x: if(held + x < 0, held, held + x), 0::BIGINT
       ) AS balance,
       balance + amount < 0 AS declined
FROM histories
"""

TYPED_TRANSACTIONS = f"""
WITH {_VALIDATION_CTES}
SELECT seq, account, payer, amount, epoch_ms(made_at) AS epoch_ms,
       {_ISO_TIMESTAMP_TEMPLATE.format("made_at")} AS time_text
FROM valid
"""

VALID_TRANSACTIONS = f"WITH {_VALIDATION_CTES} SELECT * FROM valid"

REJECTED_TRANSACTIONS = f"""
WITH {_VALIDATION_CTES} SELECT seq, rec_key, rec_value, reason FROM checked WHERE reason IS NOT NULL
"""

PUBLISHED_RECORDS = f"""
SELECT DISTINCT entry_id AS seq, account_name AS rec_key,
       json_object(
           'name', account_name, 'amount', amount,
           'time', {_ISO_TIMESTAMP_TEMPLATE.format("timezone('UTC', made_at)")}
       )::VARCHAR AS rec_value
FROM teller_entries
"""

ACCOUNT_TOTALS = f"""
WITH {_VALIDATION_CTES}
SELECT account, count(*) AS txn_count, sum(amount)::BIGINT AS balance,
       greatest(max(made_at), TIMESTAMP '1970-01-01') AS last_time
FROM valid GROUP BY account
"""

ACCOUNT_TOTALS_AS_JSON = f"""
SELECT *,
       json_object('count', txn_count, 'balance', balance, 'time', last_time)::VARCHAR
           AS balance_json
FROM (SELECT * REPLACE ({_ISO_TIMESTAMP_TEMPLATE.format("last_time")} AS last_time) FROM ({ACCOUNT_TOTALS}))
"""

RUNNING_BALANCES = f"""
WITH {_VALIDATION_CTES}
SELECT seq, account, amount, count(*) OVER so_far AS txn_count,
       (sum(amount) OVER so_far)::BIGINT AS balance,
       greatest(max(made_at) OVER so_far, TIMESTAMP '1970-01-01') AS last_time
FROM valid WINDOW so_far AS (PARTITION BY account ORDER BY seq)
"""

DAILY_STATEMENTS = f"""
WITH {_VALIDATION_CTES},
days AS (
    SELECT account, made_at::DATE AS utc_day, count(*) AS txn_count,
           coalesce(sum(amount) FILTER (amount > 0), 0)::BIGINT AS deposits,
           coalesce(-sum(amount) FILTER (amount < 0), 0)::BIGINT AS withdrawals
    FROM valid GROUP BY ALL
)
SELECT account, utc_day, txn_count,
       coalesce(sum(deposits - withdrawals) OVER (
           PARTITION BY account ORDER BY utc_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ), 0)::BIGINT AS opening_balance,
       deposits, withdrawals, opening_balance + deposits - withdrawals AS closing_balance
FROM days
"""

HOURLY_TOTALS = f"""
WITH {_VALIDATION_CTES}
SELECT account, date_trunc('hour', made_at) AS hour_start, count(*) AS txn_count,
       sum(amount)::BIGINT AS net_amount
FROM valid GROUP BY ALL
"""

RESUMED_BALANCES = f"""
WITH {_VALIDATION_CTES},
dated AS (
    SELECT *, timezone('UTC', ts)::DATE
                  < (SELECT timezone('UTC', max(ts))::DATE - 6 FROM transaction_log) AS earlier
    FROM valid
)
SELECT account, count(*) FILTER (earlier) AS snapshot_count,
       coalesce(sum(amount) FILTER (earlier), 0)::BIGINT AS snapshot_balance,
       count(*) AS txn_count, sum(amount)::BIGINT AS balance
FROM dated GROUP BY account
"""

BALANCE_BANDS = f"""
SELECT floor(balance / 1000)::BIGINT * 1000 AS band_start, count(*) AS account_count,
       sum(balance)::BIGINT AS balance_total
FROM ({ACCOUNT_TOTALS}) GROUP BY ALL
"""

BALANCES_BY_COLOUR = f"""
SELECT coalesce(colour, 'none') AS colour, count(*) AS account_count,
       sum(balance)::BIGINT AS balance_total
FROM ({ACCOUNT_TOTALS}) LEFT JOIN ({USER_COLOURS}) ON user_name = lower(account)
GROUP BY ALL
"""

OVERDRAFT_EPISODES = f"""
WITH steps AS (
    SELECT *, lead(seq) OVER in_order AS next_seq,
           count(*) FILTER (balance >= 0) OVER in_order AS episode
    FROM ({RUNNING_BALANCES}) WINDOW in_order AS (PARTITION BY account ORDER BY seq)
)
SELECT account, min(seq) AS start_seq, count(*) AS txn_count, min(balance) AS lowest_balance,
       last(next_seq ORDER BY seq) AS recovered_seq
FROM steps WHERE balance < 0 GROUP BY account, episode
"""

DUPLICATE_OVERCOUNTS = f"""
WITH {_VALIDATION_CTES},
with_copies AS (
    SELECT account, count(*) AS row_count, sum(amount) AS total
    FROM transaction_log JOIN valid USING (seq) GROUP BY account
)
SELECT account, row_count - txn_count AS extra_copies, balance,
       (total - balance)::BIGINT AS overcount
FROM with_copies JOIN ({ACCOUNT_TOTALS}) USING (account) WHERE row_count > txn_count
"""

OVERFLOWED_BALANCES = f"""
WITH overflows AS (
    SELECT account, min(seq) AS first_overflow_seq FROM ({RUNNING_BALANCES})
    WHERE try_cast(balance AS INTEGER) IS NULL GROUP BY account
)
SELECT account, first_overflow_seq, balance,
       (balance & 4294967295)::UINTEGER::BIT::INTEGER AS wrapped_balance
FROM overflows JOIN ({ACCOUNT_TOTALS}) USING (account)
"""

GUARDED_BALANCES = f"""
SELECT account, coalesce(sum(amount) FILTER (NOT declined), 0)::BIGINT AS balance,
       count(*) FILTER (NOT declined) AS accepted_count,
       count(*) FILTER (declined) AS declined_count,
       min(seq) FILTER (declined) AS first_declined_seq
FROM ({_GUARDED_STEPS}) GROUP BY account
"""

DECLINED_WITHDRAWALS = f"""
SELECT seq, account, amount, balance FROM ({_GUARDED_STEPS}) WHERE declined
"""

_RECOUNT = """
SELECT account, count(*) AS txn_count, sum(amount)::BIGINT AS balance,
       greatest(max(made_at), TIMESTAMP '1970-01-01') AS last_time
FROM valid GROUP BY account
"""

OVERDRAWN_ACCOUNTS = f"WITH {_VALIDATION_CTES} {_RECOUNT} HAVING sum(amount) < 0"

DRAWDOWNS = f"""
WITH {_VALIDATION_CTES},
balances AS (SELECT *, sum(amount) OVER (PARTITION BY account ORDER BY seq) AS held FROM valid),
falls AS (
    SELECT *, greatest(max(held) OVER (PARTITION BY account ORDER BY seq), 0) - held AS fall
    FROM balances
),
extremes AS (
    SELECT account, greatest(max(held), 0)::BIGINT AS peak_balance,
           max(fall)::BIGINT AS max_drawdown,
           first(seq ORDER BY fall DESC, seq) FILTER (fall > 0) AS drawdown_seq
    FROM falls GROUP BY account
)
SELECT * FROM ({_RECOUNT}) JOIN extremes USING (account)
"""

PAYER_PROFILES = f"""
WITH {_VALIDATION_CTES},
versions AS (
    SELECT * FROM profile_log WHERE rec_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rec_key, ts ORDER BY seq DESC) = 1
)
SELECT t.seq, t.rec_key, t.rec_value, lower(t.payer) AS lookup_key, v.rec_value AS profile,
       if(v.rec_value IS NULL, NULL, v.seq) AS profile_seq
FROM fields t ASOF LEFT JOIN versions v ON lower(t.payer) = v.rec_key AND t.ts >= v.ts
WHERE t.rec_key IS NOT NULL AND t.rec_value IS NOT NULL
"""

_INTEGER_FIELD_TEMPLATE = """
CASE WHEN json_type(body, '$.{0}') LIKE '%INT' THEN try_cast(body ->> '$.{0}' AS BIGINT) END
"""
_LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?"

BALANCE_DIFFERENCES = f"""
WITH {_VALIDATION_CTES},
updates AS (
    SELECT seq, rec_key AS account, rec_value,
           {_INTEGER_FIELD_TEMPLATE.format("count")} AS published_count,
           {_INTEGER_FIELD_TEMPLATE.format("balance")} AS published_balance,
           CASE WHEN regexp_full_match(body ->> '$.time', '{_LOCAL_TIME_PATTERN}Z')
                THEN try_cast(rtrim((body ->> '$.time')[:23], 'Z') AS TIMESTAMP)
                END AS published_time
    FROM (
        SELECT *, CASE WHEN json_valid(rec_value) THEN rec_value::JSON END AS body
        FROM published_balance_log WHERE rec_key IS NOT NULL
    )
),
latest AS (
    SELECT * FROM updates WHERE rec_value IS NULL OR COLUMNS('published_') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account ORDER BY seq DESC) = 1
)
SELECT account,
       CASE WHEN published_count IS NULL THEN 'unpublished'
            WHEN txn_count IS NULL THEN 'unexpected'
            WHEN published_count < txn_count THEN 'behind'
            WHEN published_count > txn_count THEN 'ahead'
            WHEN published_balance <> balance THEN 'balance_differs'
            WHEN published_time <> last_time THEN 'time_differs' END AS status,
       txn_count, balance, last_time, published_count, published_balance, published_time
FROM ({_RECOUNT}) FULL JOIN (FROM latest WHERE rec_value IS NOT NULL) USING (account)
WHERE status IS NOT NULL
"""

_QUOTE_REPAIRED_LOG = """(
    SELECT * REPLACE (if(quotes, replace(rec_value, chr(39), '"'), rec_value) AS rec_value)
    FROM (SELECT *, NOT contains(rec_value, '"') AS quotes FROM transaction_log)
)"""

REPAIRED_TRANSACTIONS = rf"""
WITH {_VALIDATION_CTES.replace("transaction_log", _QUOTE_REPAIRED_LOG)},
retimed AS (
    SELECT *, body ->> '$.time' AS time, {_INTEGER_FIELD_TEMPLATE.format("time")} AS millis,
           CASE WHEN regexp_full_match(time, '{_LOCAL_TIME_PATTERN}[+-]((0\d|1[0-7]):[0-5]\d|18:00)')
                THEN try_cast(time[:-7][:23] AS TIMESTAMP)
                     - (ltrim(time[-6:], '+') || ':00')::INTERVAL
                END AS shifted,
           CASE WHEN millis BETWEEN 1e12 AND 1e13 - 1 THEN epoch_ms(millis) END AS counted
    FROM checked WHERE reason = 'bad_time' OR reason IS NULL AND quotes
)
SELECT seq, (SELECT max(seq) FROM transaction_log) + row_number() OVER (ORDER BY seq) AS replay_seq,
       rec_key AS account,
       concat_ws(',', if(quotes, 'quotes', NULL), if(shifted IS NULL, NULL, 'offset'),
                 if(counted IS NULL, NULL, 'epoch')) AS repairs,
       amount, coalesce(made_at, shifted, counted) AS made_at
FROM retimed WHERE coalesce(made_at, shifted, counted) IS NOT NULL
"""
