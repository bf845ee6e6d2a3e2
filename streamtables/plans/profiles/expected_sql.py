"""DuckDB SQL that computes the expected results of the profile queries."""

from streamtables.plans.colours.expected_sql import USER_COLOURS

PROFILE_RECORDS = "SELECT DISTINCT * FROM profile_log WHERE rec_key IS NOT NULL"

_FIELDS = f"""
SELECT seq, rec_key, split_part(piece, '=', 1) AS name,
       arg_max(piece[strpos(piece, '=') + 1:], place) AS content
FROM (
    SELECT seq, rec_key, unnest(pieces) AS piece, unnest(range(len(pieces))) AS place
    FROM (SELECT *, string_split(rec_value, ',') AS pieces FROM ({PROFILE_RECORDS}))
)
WHERE contains(piece, '=') GROUP BY ALL
"""

VERSION_DOMAINS = f"""
SELECT seq, lower(string_split(content, '@')[-1]) AS mail_domain
FROM ({_FIELDS}) WHERE name = 'Email' AND contains(content, '@')
"""

COMPACTED_LOG = f"""
SELECT rec_key, seq, timezone('UTC', ts) AS ts, rec_value FROM ({PROFILE_RECORDS})
QUALIFY seq = max(seq) OVER (PARTITION BY rec_key)
"""

LIVE_PROFILES = f"""
SELECT rec_key, seq, rec_value AS profile FROM ({COMPACTED_LOG}) WHERE rec_value IS NOT NULL
"""

LIVE_PROFILES_WITH_FIELDS = f"""
SELECT rec_key, seq, profile,
       max(content) FILTER (name = 'First') AS first_name,
       max(content) FILTER (name = 'Last') AS last_name,
       max(content) FILTER (name = 'Email') AS email,
       max(content) FILTER (name = 'Handle') AS handle
FROM ({LIVE_PROFILES}) LEFT JOIN ({_FIELDS}) USING (rec_key, seq) GROUP BY ALL
"""

MERGE_OUTCOMES = f"""
WITH snapshot AS (
    SELECT * FROM ({PROFILE_RECORDS})
    WHERE timezone('UTC', ts)::DATE < (SELECT timezone('UTC', max(ts))::DATE - 6 FROM profile_log)
    QUALIFY seq = max(seq) OVER (PARTITION BY rec_key)
)
SELECT rec_key, merged.seq, merged.rec_value AS profile,
       CASE WHEN merged.seq = snapshot.seq THEN 'kept'
            WHEN merged.rec_value IS NULL THEN if(snapshot.rec_value IS NULL, 'absent', 'deleted')
            ELSE if(snapshot.rec_value IS NULL, 'inserted', 'updated') END AS outcome
FROM ({COMPACTED_LOG}) merged LEFT JOIN snapshot USING (rec_key)
"""

USERS_PER_DOMAIN = f"""
SELECT coalesce(mail_domain, '(none)') AS mail_domain,
       count(*) FILTER (seq IN (SELECT seq FROM ({LIVE_PROFILES}))) AS user_count
FROM ({PROFILE_RECORDS}) LEFT JOIN ({VERSION_DOMAINS}) USING (seq)
WHERE rec_value IS NOT NULL GROUP BY ALL
"""

PROFILE_VERSIONS = f"""
WITH changes AS (
    SELECT * FROM ({PROFILE_RECORDS})
    QUALIFY rec_value IS DISTINCT FROM lag(rec_value) OVER (PARTITION BY rec_key ORDER BY seq)
)
SELECT rec_key, count(rec_value) OVER in_order AS version_no, rec_value AS profile,
       seq AS from_seq, lead(seq) OVER in_order AS to_seq,
       lead(if(rec_value IS NULL, 'delete', 'update')) OVER in_order AS ended_by
FROM changes WINDOW in_order AS (PARTITION BY rec_key ORDER BY seq)
QUALIFY rec_value IS NOT NULL
"""

FIELD_CHANGES = f"""
WITH fields AS ({_FIELDS}),
successors AS (
    SELECT seq, lead(seq) OVER (PARTITION BY rec_key ORDER BY seq) AS next_seq
    FROM ({PROFILE_RECORDS})
),
earlier AS (
    SELECT next_seq AS seq, rec_key, name, content
    FROM fields JOIN successors USING (seq) WHERE next_seq IS NOT NULL
)
SELECT seq, name AS field_name, rec_key, earlier.content AS old_content,
       fields.content AS new_content
FROM earlier FULL JOIN fields USING (seq, rec_key, name)
WHERE earlier.content IS DISTINCT FROM fields.content
"""

USER_GROUPS = f"""
WITH RECURSIVE contacts AS (
    SELECT DISTINCT rec_key, name, lower(content) AS content FROM ({_FIELDS})
    WHERE name IN ('Email', 'Handle') AND content <> ''
),
links AS (
    SELECT DISTINCT a.rec_key AS near, b.rec_key AS far
    FROM contacts a JOIN contacts b USING (name, content)
),
reach AS (
    SELECT rec_key, rec_key AS other FROM ({PROFILE_RECORDS}) WHERE rec_value IS NOT NULL
    UNION
    SELECT rec_key, far FROM reach JOIN links ON near = other
)
SELECT rec_key, min(other) AS group_key, count(*) AS group_size FROM reach GROUP BY rec_key
"""

USER_OVERVIEW = f"""
WITH bought AS (
    SELECT rec_key AS user_key, count(DISTINCT seq) AS purchases,
           timezone('UTC', max(ts)) AS last_purchase_ts
    FROM purchase_log WHERE rec_key IS NOT NULL AND rec_value IS NOT NULL GROUP BY ALL
)
SELECT user_key, profile, colour, coalesce(purchases, 0) AS purchase_count, last_purchase_ts
FROM (SELECT rec_key AS user_key, profile FROM ({LIVE_PROFILES}))
FULL JOIN (SELECT user_name AS user_key, colour FROM ({USER_COLOURS})) USING (user_key)
FULL JOIN bought USING (user_key)
"""
