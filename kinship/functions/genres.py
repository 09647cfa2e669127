"""Three readings of one free-text genre string, as column expressions.

* tags: split on "/" only, trimmed, mapped through exact synonyms (case-sensitive);
* coarse: first keyword found, case-insensitively, in the first listed genre;
* base: the first listed genre without qualifiers and without one leading adjective.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinship.functions import vocab
from kinship.functions.text import col_of, has_visible_char, strip_space


def _strip_lambda(x: Column) -> Column:
    return F.regexp_replace(x, r"(?U)^\s+|\s+$", "")


def genre_tags(genre: Column | str, synonyms: dict[str, str] | None = None) -> Column:
    """Tokens of the genre split on "/", each stripped and mapped through ``synonyms``."""
    synonyms = vocab.GENRE_SYNONYMS if synonyms is None else synonyms
    mapping = F.create_map(*[F.lit(x) for kv in synonyms.items() for x in kv]) if synonyms else None

    def norm(t: Column) -> Column:
        t = _strip_lambda(t)
        if mapping is None:
            return t
        return F.coalesce(F.try_element_at(mapping, t), t)

    return F.transform(F.split(col_of(genre), "/"), norm)


def multi_hot(tags: Column | str, vocabulary: list[str] | None = None, weight: float = 1.0) -> Column:
    """One indicator per vocabulary entry: ``weight`` if some tag equals it exactly, else 0.

    A null tag array gives all zeros. One higher-order function over the
    vocabulary as a literal array.
    """
    vocabulary = vocab.GENRE_VOCABULARY if vocabulary is None else vocabulary
    tags = F.coalesce(col_of(tags), F.array().cast("array<string>"))
    return F.transform(F.lit(list(vocabulary)),
                       lambda g: F.when(F.array_contains(tags, g), F.lit(float(weight))).otherwise(F.lit(0.0)))


def coarse_genre(genre: Column | str, keywords: list[str] | None = None) -> Column:
    """Broad genre: the first keyword, in list order, contained (ignoring case) in the
    text before the first "/" and then before the first ","; ``Other`` if none,
    ``Unknown`` for a null or blank genre."""
    keywords = vocab.COARSE_KEYWORDS if keywords is None else keywords
    g = col_of(genre)
    head = F.lower(strip_space(F.substring_index(F.substring_index(g, "/", 1), ",", 1)))
    found = F.try_element_at(F.filter(F.lit(list(keywords)), lambda k: F.instr(head, F.lower(k)) > 0), F.lit(1))
    return F.when(~has_visible_char(g), F.lit("Unknown")).otherwise(F.coalesce(found, F.lit("Other")))


def base_genre(genre: Column | str, prefixes: list[str] | None = None) -> Column:
    """Base genre: text before the first ";", "(" and "/" (stripped after each cut),
    without the first matching case-sensitive prefix; empty for a missing genre."""
    prefixes = vocab.BASE_GENRE_PREFIXES if prefixes is None else prefixes
    g = F.coalesce(col_of(genre), F.lit(""))
    for sep in (";", "(", "/"):
        g = strip_space(F.substring_index(g, sep, 1))
    first = F.try_element_at(F.filter(F.lit(list(prefixes)), lambda p: g.startswith(p)), F.lit(1))
    rest = F.substr(g, F.length(first) + F.lit(1))
    return strip_space(F.when(first.isNull(), g).otherwise(rest))
