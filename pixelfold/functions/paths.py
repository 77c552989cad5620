"""Column expressions over file paths: names, labels and the listing rule of the file scan.

A file's label is its immediate parent folder, taken verbatim from the path: case, spaces,
``+`` and Unicode form are kept, so folders that look alike are still different labels.
The listing rule mirrors a ``binaryFile`` scan with ``pathGlobFilter="*.jpg"``: the match is
case-sensitive, names starting with ``_`` or ``.`` are hidden, and empty files are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SUFFIX = ".jpg"
HIDDEN_PREFIXES = ("_", ".")


def _segments(path: Column | str) -> Column:
    return F.split(F.col(path) if isinstance(path, str) else path, "/")


def name_from_path(path: Column | str = "path") -> Column:
    """Last ``/`` segment of a path."""
    return F.try_element_at(_segments(path), F.lit(-1))


def label_from_path(path: Column | str = "path") -> Column:
    """Second-to-last ``/`` segment of a path; NULL when the path has a single segment."""
    return F.try_element_at(_segments(path), F.lit(-2))


def is_hidden(name: Column) -> Column:
    """Names the file scan never lists, whatever the pattern."""
    return F.startswith(name, F.lit(HIDDEN_PREFIXES[0])) | F.startswith(name, F.lit(HIDDEN_PREFIXES[1]))


def is_listed(
    path: Column | str = "path", length: Column | str = "length", suffix: str = DEFAULT_SUFFIX
) -> Column:
    """True for files the ``*<suffix>`` scan lists: matching name, not hidden, not empty."""
    name = name_from_path(path)
    size = F.col(length) if isinstance(length, str) else length
    return F.endswith(name, F.lit(suffix)) & ~is_hidden(name) & (size > 0)


def skip_reason(
    path: Column | str = "path", length: Column | str = "length", suffix: str = DEFAULT_SUFFIX
) -> Column:
    """Why the scan leaves a file out: 'hidden', then 'pattern', then 'empty'; NULL if listed."""
    name = name_from_path(path)
    size = F.col(length) if isinstance(length, str) else length
    return (
        F.when(is_hidden(name), F.lit("hidden"))
        .when(~F.endswith(name, F.lit(suffix)), F.lit("pattern"))
        .when(size <= 0, F.lit("empty"))
    )
