"""Building blocks of the DuckDB statements that restate the queries.

DuckDB's ``//`` is integer division and ``/`` is floating division; half-up
rounding is written with integers the same way the Spark side computes it.
"""

USERS = "SELECT DISTINCT username FROM activity_log"

WORKING_DATES = "SELECT DISTINCT datetime::DATE AS work_date FROM activity_log WHERE datetime IS NOT NULL"


def whole(ts: str) -> str:
    """Whole seconds since the epoch with the fraction dropped."""
    return f"epoch(date_trunc('second', {ts}))::BIGINT"


def half_up(n: str, d: str) -> str:
    """Integer n / d rounded half away from zero (d > 0); NULL stays NULL."""
    return (
        f"(CASE WHEN ({n}) >= 0 THEN (2 * ({n}) + ({d})) // (2 * ({d})) "
        f"ELSE -((-2 * ({n}) + ({d})) // (2 * ({d}))) END)"
    )


def user_days(source: str = "activity_log") -> str:
    """Per user-day: login, logout, samples, active samples, lateness and span."""
    return f"""
SELECT username, work_date, login, logout, samples, active_samples,
       login > work_date + INTERVAL 9 HOUR AS is_late,
       CASE WHEN login > work_date + INTERVAL 9 HOUR
            THEN {whole('login')} - epoch(work_date + INTERVAL 9 HOUR)::BIGINT ELSE 0 END AS late_seconds,
       {whole('logout')} - {whole('login')} AS work_seconds
FROM (SELECT username, datetime::DATE AS work_date, min(datetime) AS login, max(datetime) AS logout,
             count(*)::BIGINT AS samples,
             count(*) FILTER (WHERE coalesce(keyboard > 0, false) OR coalesce(mouse > 0, false))::BIGINT
               AS active_samples
      FROM {source} WHERE datetime IS NOT NULL GROUP BY ALL)
"""


FLAGS = """
SELECT username, datetime::DATE AS work_date, datetime,
       CASE WHEN coalesce(keyboard > 0, false) OR coalesce(mouse > 0, false) THEN 1 ELSE 0 END AS flag
FROM {source} WHERE datetime IS NOT NULL
"""


def idle_samples(source: str = "activity_log") -> str:
    """Per user-day samples in maximal inactive runs of at least 6 (user-days without runs omitted)."""
    return f"""
SELECT username, work_date, sum(n) FILTER (WHERE n >= 6)::BIGINT AS idle_samples
FROM (SELECT username, work_date, island, count(*) AS n
      FROM (SELECT *, sum(flag) OVER (PARTITION BY username, work_date ORDER BY datetime, flag DESC
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
            FROM ({FLAGS.format(source=source)}))
      WHERE flag = 0 GROUP BY ALL)
GROUP BY ALL
"""


def idle_by_user(source: str = "activity_log", users: str = USERS) -> str:
    """Per user: sum of daily idle hours rounded half up to hundredths; 0 if none."""
    return f"""
SELECT u.username, coalesce(sum({half_up('i.idle_samples * 500', '60')}), 0) / 100 AS idle_hours
FROM ({users}) u LEFT JOIN ({idle_samples(source)}) i ON u.username IS NOT DISTINCT FROM i.username
GROUP BY ALL
"""


def export_as_log(extra: str = "") -> str:
    """The export in canonical columns; times that do not parse are NULL."""
    return rf"""
SELECT CASE WHEN regexp_full_match(datetime, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?')
            THEN try_cast(datetime AS TIMESTAMP) END AS datetime,
       user_name AS username, keyboard, mouse, host_name AS host{extra}
FROM activity_export
"""


EXPORT_AS_LOG = export_as_log()
