"""SQL fragment builders shared across query plans."""


def window_end_sql(size_s: int, time_col: str = "ts") -> str:
    """Build an expression for the end of the tumbling window containing ``time_col``."""
    return f"(time_bucket(to_seconds({size_s}), {time_col}, TIMESTAMP '1970-01-01') + to_seconds({size_s}))"


def sliding_windows_sql(events: str, size_s: int, slide_s: int) -> str:
    """Build a subquery that explodes each event into its sliding windows, adding ``window_start``/``window_end``."""
    return f"""(
        SELECT *, {window_end_sql(slide_s)} + to_seconds(step * {slide_s}) AS window_end,
               window_end - to_seconds({size_s}) AS window_start
        FROM (SELECT *, unnest(range({size_s // slide_s})) AS step FROM {events} WHERE ts IS NOT NULL))"""


def ranking_sql(windowed_events: str, key_col: str, top_n: int) -> str:
    """Build a query for the ``top_n`` most frequent keys in each window."""
    return f"""
    SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, {key_col}) AS rank, {key_col}, cnt
    FROM (SELECT window_end, {key_col}, count(*) AS cnt FROM {windowed_events} GROUP BY ALL)
    QUALIFY rank <= {top_n}"""


def report_sql(ranking_query: str, line_expr: str) -> str:
    """Build a query that formats a ranking as one text report per window, using ``line_expr`` for each row."""
    return f"""
    SELECT window_end,
           concat_ws(chr(10), strftime(window_end, 'window end: %Y-%m-%d %H:%M:%S.0'),
                     string_agg({line_expr}, chr(10) ORDER BY rank), repeat('=', 32)) AS report
    FROM ({ranking_query}) GROUP BY window_end"""


def non_null_rows_sql(table: str, *columns: str, where: str = "true") -> str:
    """Build a subquery for rows that satisfy ``where`` and have no nulls in ``columns``."""
    return f"(SELECT * FROM {table} WHERE {' AND '.join([where, *[f'{name} IS NOT NULL' for name in columns]])})"


def views_sql(behavior_events: str, *columns: str) -> str:
    """Build a subquery for page views that have no nulls in ``columns``."""
    return non_null_rows_sql(behavior_events, *columns, where="behavior = 'pv'")
