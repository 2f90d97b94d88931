"""DuckDB expressions used by the reference SQL that tests compare the jobs with.

Each reads a text date in one of the feed layouts, strictly: the whole text
must match and the date must exist, else NULL.
"""


def iso_day(c: str) -> str:
    """``yyyy-MM-dd`` text as a DATE."""
    return (f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)")


def sale_time(c: str = "activity_date") -> str:
    """``ddMMMyyyy:HH:mm:ss`` text (month in any case) as a TIMESTAMP."""
    return (f"(CASE WHEN regexp_full_match({c}, "
            f"'[0-9]{{2}}[A-Za-z]{{3}}[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({c}, '%d%b%Y:%H:%M:%S') END)")


def sale_day(c: str = "activity_date") -> str:
    """``ddMMMyyyy:HH:mm:ss`` text as a DATE."""
    return f"CAST({sale_time(c)} AS DATE)"


def closing_time(c: str = "activity_date") -> str:
    """``yy-dd-MM:HH:mm:ss`` text (year 20yy) as a TIMESTAMP."""
    return (f"(CASE WHEN regexp_full_match({c}, "
            f"'[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime('20' || {c}, '%Y-%d-%m:%H:%M:%S') END)")


def closing_day(c: str = "activity_date") -> str:
    """``yy-dd-MM:HH:mm:ss`` text (year 20yy) as a DATE."""
    return f"CAST({closing_time(c)} AS DATE)"
