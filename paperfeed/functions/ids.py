"""Paper ID expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One trailing, lower-case ".pdf" at the very end of the text (\z: no newline allowance).
PDF_SUFFIX = r"\.pdf\z"
# Blanks, a file ending or a version at the end, in any order and number; blanks at the start.
EXTRAS = r"\A[ \t\r\n]+|(?:[ \t\r\n]|\.[pP][dD][fF]|[vV][0-9]+)+\z"


def clean_paper_id(c: Column) -> Column:
    """Drop one trailing case-sensitive ``.pdf``; ``a.pdf.pdf`` keeps one, ``a.PDF`` is unchanged.

    IDs stay text throughout so that ``2004.12900`` keeps its trailing zeros. Null stays null.
    """
    return F.regexp_replace(c.cast("string"), PDF_SUFFIX, "")


def bare_paper_id(c: Column) -> Column:
    """The ID without blanks around it and without file endings and versions after it."""
    return F.regexp_replace(c, EXTRAS, "")


def has_pdf_suffix(c: Column) -> Column:
    """True where :func:`clean_paper_id` changes the ID."""
    return c.rlike(PDF_SUFFIX)


def vote_token(paper_id: Column, rating: Column) -> Column:
    """History token: the ID followed by ``+1`` for an upvote and ``-1`` for any other rating."""
    return F.concat(paper_id, F.when(rating == 1, F.lit("+1")).otherwise(F.lit("-1")))
