"""Extract file metadata from paths on the file share. Paths are relative and "/"-separated."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from stressledger.conventions import RESULT_EXTENSION, TICKET_NAME_TOKEN
from stressledger.functions.sql import sql_literal


def base_name(path: str) -> Column:
    """Return the last component of a path."""
    return expr(f"substring_index({path}, '/', -1)")


def folder_date(path: str) -> Column:
    """Parse the yyyyMMdd prefix of the parent directory's name as a date, or return null."""
    folder_and_name = f"substring_index({path}, '/', -2)"
    return expr(f"""
        CASE WHEN {folder_and_name} RLIKE '^(?!0000)[0-9]{{8}}[^/]*/'
             THEN try_to_date(substring({folder_and_name}, 1, 8), 'yyyyMMdd') END""")


def file_kind(path: str) -> Column:
    """Classify a file as "ticket", "result" or null. Files directly in the root are null."""
    return expr(rf"""
        CASE WHEN NOT contains({path}, '/') THEN NULL
             WHEN {path} RLIKE r'(?i)\.{RESULT_EXTENSION}\z' THEN 'result'
             WHEN {path} RLIKE r'(?i)\.xlsx\z'
                  AND contains(substring_index({path}, '/', -1), {sql_literal(TICKET_NAME_TOKEN)})
             THEN 'ticket' END""")


def ensure_result_suffix(name: str) -> Column:
    """Append the result extension to a file name that an operator entered without it.

    "XLS" anywhere after the first character counts as the extension. The match is case-sensitive,
    so "a.xls" becomes "a.xls.XLS" and is later reported in the audit as a missing file.
    """
    return expr(
        f"if(locate('{RESULT_EXTENSION}', {name}, 2) > 0, {name}, {name} || '.{RESULT_EXTENSION}')"
    )
