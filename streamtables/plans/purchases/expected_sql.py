"""DuckDB SQL that computes the expected results of the purchase queries."""

from streamtables.plans.banking.expected_sql import VALID_TRANSACTIONS
from streamtables.plans.profiles.expected_sql import (
    COMPACTED_LOG,
    LIVE_PROFILES,
    PROFILE_RECORDS,
    VERSION_DOMAINS,
)

PURCHASES = """
SELECT DISTINCT seq, rec_key, ts, rec_value AS purchase
FROM purchase_log WHERE rec_key IS NOT NULL AND rec_value IS NOT NULL
"""

_WITH_PROFILE_AS_OF = f"""
SELECT p.*, v.rec_value AS profile, if(v.rec_value IS NULL, NULL, v.seq) AS profile_seq
FROM ({PURCHASES}) p
ASOF LEFT JOIN ({PROFILE_RECORDS}) v ON p.rec_key = v.rec_key AND p.seq >= v.seq
"""

_WITH_CURRENT_PROFILE = f"""
SELECT p.*, v.profile, v.seq AS profile_seq
FROM ({PURCHASES}) p LEFT JOIN ({LIVE_PROFILES}) v USING (rec_key)
"""

_OUTPUT_LOGS_TEMPLATE = """
SELECT unnest(if(profile IS NULL, ['left'], ['left', 'inner'])) AS log_name,
       seq, rec_key, profile_seq,
       'Purchase=' || purchase || ',UserInfo=' || coalesce('[' || profile || ']', 'null')
           AS enriched
FROM ({})
"""

LOGS_AS_OF_ARRIVAL = _OUTPUT_LOGS_TEMPLATE.format(_WITH_PROFILE_AS_OF)

TEXTS_AS_OF_ARRIVAL = f"SELECT * EXCLUDE (profile_seq) FROM ({LOGS_AS_OF_ARRIVAL})"

TEXTS_WITH_CURRENT_PROFILES = f"""
SELECT * EXCLUDE (profile_seq) FROM ({_OUTPUT_LOGS_TEMPLATE.format(_WITH_CURRENT_PROFILE)})
"""

PURCHASES_OF_LIVE_USERS = f"""
SELECT * EXCLUDE (ts) FROM ({_WITH_CURRENT_PROFILE}) WHERE profile IS NOT NULL
"""

TRANSACTIONS_WITH_OWNERS = f"""
SELECT DISTINCT t.seq, t.rec_key, t.rec_value, lower(t.rec_key) AS lookup_key, v.profile
FROM transaction_log t LEFT JOIN ({LIVE_PROFILES}) v ON v.rec_key = lower(t.rec_key)
WHERE t.rec_key IS NOT NULL AND t.rec_value IS NOT NULL
"""

PROFILES_AS_OF_EVENT_TIME = f"""
WITH versions AS (
    SELECT * FROM ({PROFILE_RECORDS}) QUALIFY seq = max(seq) OVER (PARTITION BY rec_key, ts)
)
SELECT p.seq, p.rec_key, timezone('UTC', p.ts) AS ts, p.purchase, v.rec_value AS profile,
       if(v.rec_value IS NULL, NULL, v.seq) AS profile_seq
FROM ({PURCHASES}) p ASOF LEFT JOIN versions v ON p.rec_key = v.rec_key AND p.ts >= v.ts
"""

DRIFTED_PURCHASES = f"""
SELECT p.seq, rec_key, p.profile AS profile_then, v.profile AS profile_now,
       CASE WHEN p.profile IS NULL THEN 'created'
            WHEN v.profile IS NULL THEN 'deleted' ELSE 'changed' END AS drift
FROM ({_WITH_PROFILE_AS_OF}) p LEFT JOIN ({LIVE_PROFILES}) v USING (rec_key)
WHERE p.profile IS DISTINCT FROM v.profile
"""

UNMATCHED_PURCHASES = f"""
SELECT p.seq, p.rec_key, p.purchase,
       CASE WHEN bool_or(v.seq < p.seq) THEN 'deleted'
            WHEN bool_or(v.seq > p.seq) THEN 'not_yet_created' ELSE 'unknown' END AS reason
FROM ({_WITH_PROFILE_AS_OF}) p
LEFT JOIN profile_log v ON v.rec_key = p.rec_key AND v.rec_value IS NOT NULL
WHERE p.profile IS NULL GROUP BY p.seq, p.rec_key, p.purchase
"""

PURGED_LOG = f"""
SELECT DISTINCT seq, timezone('UTC', ts) AS ts, rec_key, rec_value FROM purchase_log
ANTI JOIN (SELECT rec_key FROM ({COMPACTED_LOG}) WHERE rec_value IS NULL) USING (rec_key)
"""

REPAIRED_PURCHASES = f"""
SELECT p.seq, p.rec_key, v.seq AS profile_seq,
       'Purchase=' || p.purchase || ',UserInfo=[' || v.rec_value || ']' AS enriched
FROM (SELECT * FROM ({_WITH_PROFILE_AS_OF}) WHERE profile IS NULL) p
ASOF JOIN (SELECT * FROM ({PROFILE_RECORDS}) WHERE rec_value IS NOT NULL) v
    ON p.rec_key = v.rec_key AND p.seq < v.seq
WHERE v.ts <= p.ts + INTERVAL 1 HOUR
"""

PURCHASES_PER_DOMAIN_AND_DAY = f"""
SELECT coalesce(mail_domain, '(none)') AS mail_domain, timezone('UTC', ts)::DATE AS utc_day,
       count(*) AS purchase_count
FROM ({_WITH_PROFILE_AS_OF}) p LEFT JOIN ({VERSION_DOMAINS}) d ON d.seq = p.profile_seq
GROUP BY ALL
"""

PURCHASE_SESSIONS = f"""
WITH gaps AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY rec_key ORDER BY ts, seq) AS gap
    FROM ({PURCHASES})
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY rec_key ORDER BY ts, seq)
                  AS session
    FROM gaps
)
SELECT rec_key, timezone('UTC', min(ts)) AS first_ts, timezone('UTC', max(ts)) AS last_ts,
       count(*) AS purchase_count
FROM numbered GROUP BY rec_key, session
"""

NEAREST_PAYMENTS = f"""
SELECT p.seq, p.rec_key, w.seq AS payment_seq, w.amount
FROM ({PURCHASES}) p
LEFT JOIN (FROM ({VALID_TRANSACTIONS}) WHERE amount < 0) w
    ON p.rec_key = lower(w.account) AND abs(epoch_us(p.ts) - epoch_us(w.ts)) <= 3600000000
QUALIFY row_number() OVER (
    PARTITION BY p.seq ORDER BY abs(epoch_us(p.ts) - epoch_us(w.ts)), w.seq
) = 1
"""
