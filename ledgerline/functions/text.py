"""Text cleaning rules as Spark column expressions.

``title`` is the workhorse: category values, names, payment statuses and service names are all
standardised by it. Spark's ``initcap`` only starts a word after white space, so ``o'neil`` would
stay ``O'neil``; here a word is any maximal run of letters and digits of any script, and every
other character separates words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole words, each with the separator after it, and separators without a word before them.
_PIECES = r"[\p{L}\p{Nd}]+[^\p{L}\p{Nd}]?|[^\p{L}\p{Nd}]"
# Text made only of spaces, digits and letters whose title case is their upper case: Spark's initcap gives the same words.
_WORDS_AND_SPACES = r"\A[A-Za-z0-9À-ÖØ-Þà-öø-ÿ ]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other white space stay."""
    return F.btrim(_col(c), F.lit(" "))


def blank_to_null(c: Column | str) -> Column:
    """Turn the empty string into NULL."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def capitalize_words(c: Column | str) -> Column:
    """Upper-case the first character of every letter/digit run and lower-case the rest.

    No trimming and no blank test: ``''`` stays ``''`` and NULL stays NULL. Text made only of
    common Latin letters, digits and spaces takes the code-generated ``initcap``; other text is cut into
    words and separators, and every piece capitalised with array functions.
    """
    c = _col(c)
    pieces = F.regexp_extract_all(c, F.lit(_PIECES), F.lit(0))
    general = F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))),
        "",
    )
    return F.when(c.rlike(_WORDS_AND_SPACES), F.initcap(c)).otherwise(general)


def title(c: Column | str) -> Column:
    """Trim spaces, turn a blank into NULL, then capitalise every word."""
    return capitalize_words(blank_to_null(trim_spaces(c)))


def clean_plan_type(c: Column | str) -> Column:
    """Delete every '-' and '_' and then apply ``title``; inner spaces stay."""
    return title(F.translate(_col(c), "-_", ""))


def clean_device_model(c: Column | str) -> Column:
    """Trim, blank to NULL, keep ASCII letters, digits and spaces, then capitalise.

    The character filter runs after the blank test, so ``'###'`` becomes ``''`` rather than NULL.
    """
    kept = F.regexp_replace(blank_to_null(trim_spaces(c)), r"[^A-Za-z0-9 ]", "")
    return capitalize_words(kept)


def clean_email(c: Column | str) -> Column:
    """Trim spaces and blank to NULL; case and content are kept and not validated."""
    return blank_to_null(trim_spaces(c))


def normalized_category(c: Column | str) -> Column:
    """Trim and capitalise for profiling, keeping ``''`` apart from NULL."""
    return capitalize_words(trim_spaces(c))
