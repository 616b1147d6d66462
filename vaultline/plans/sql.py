"""SQL fragments (DuckDB dialect) shared by the reference SQL of the jobs.

They restate the column expressions of ``vaultline.functions`` for the checks
that compare each job with plain SQL over the same tables.
"""

# Unicode white space as Java's (?U)\s defines it, for the RE2 engine.
WS = r"[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def normalized_sql(col: str = "event") -> str:
    return f"lower(regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g'))"


def clean_event_sql(col: str = "event") -> str:
    n = normalized_sql(col)
    return f"(CASE WHEN {n} IN ('create', 'add', 'leave') THEN {n} END)"


def hash_key_sql(a: str, b: str) -> str:
    """The 64-bit MD5 key of two non-NULL integer parts (see ``functions.keys.hash_key``)."""
    hexd = f"('0x' || substr(md5(CAST({a} AS VARCHAR) || '|' || CAST({b} AS VARCHAR)), 1, 16))::UBIGINT"
    return (
        f"(({hexd})::HUGEINT - CASE WHEN {hexd} >= 9223372036854775808 "
        f"THEN 18446744073709551616::HUGEINT ELSE 0::HUGEINT END)::BIGINT"
    )


def percent_sql(part: str, whole: str) -> str:
    return f"(CASE WHEN {whole} > 0 THEN ((20000 * {part} + {whole}) // (2 * {whole}))::DOUBLE / 100 ELSE 0.0 END)"


CLEAN_LOG = f"""clean_log AS (
  SELECT group_id, user_id, user_id_from, {clean_event_sql()} AS event, datetime, load_dt, load_src
  FROM group_log)"""

STAGING = f"""staging AS (
  SELECT group_id, user_id, user_id_from, {clean_event_sql()} AS event, datetime, load_dt, load_src
  FROM group_log WHERE group_id IS NOT NULL AND user_id IS NOT NULL)"""

HUBS = """uh AS (SELECT DISTINCT user_id, hk_user_id FROM h_users),
gh AS (SELECT DISTINCT group_id, hk_group_id FROM h_groups)"""

LINK = f"""link AS (
  SELECT DISTINCT {hash_key_sql('uh.hk_user_id', 'gh.hk_group_id')} AS hk_l_user_group_activity,
         uh.hk_user_id, gh.hk_group_id
  FROM staging s JOIN uh ON s.user_id = uh.user_id JOIN gh ON s.group_id = gh.group_id
  WHERE s.event IN ('add', 'create'))"""

SATELLITE = """sat AS (
  SELECT l.hk_l_user_group_activity, s.user_id_from, s.event, s.datetime AS event_dt
  FROM staging s JOIN uh ON s.user_id = uh.user_id JOIN gh ON s.group_id = gh.group_id
  JOIN link l ON l.hk_user_id = uh.hk_user_id AND l.hk_group_id = gh.hk_group_id)"""

COHORT = """cohort AS (
  SELECT hk_group_id, group_id, registration_dt
  FROM (SELECT DISTINCT hk_group_id, group_id, registration_dt FROM h_groups)
  ORDER BY registration_dt NULLS LAST, hk_group_id LIMIT 10)"""

AUTHORS = """authors AS (
  SELECT d.hk_group_id, count(DISTINCT m.hk_user_id) AS cnt_users_in_group_with_messages
  FROM l_groups_dialogs d JOIN l_user_message m ON d.hk_message_id = m.hk_message_id
  GROUP BY d.hk_group_id)"""

VAULT = ",\n".join([STAGING, HUBS, LINK])
