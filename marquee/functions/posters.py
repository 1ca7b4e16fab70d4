"""Generated-poster addresses for movies without a poster image.

The address is built from the title's search key and a style phrase chosen by
the movie's primary genre. Nothing is fetched; only the string is built.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.genres import genre_tokens, primary_genre
from marquee.functions.titles import search_key

DEFAULT_POSTER_BASE = "https://image.pollinations.ai"

# Style phrase per primary genre, used in the generated-poster prompt.
GENRE_STYLES = {
    "Action": "action movie poster, dramatic lighting, explosions",
    "Adventure": "adventure movie poster, epic landscape, treasure",
    "Comedy": "comedy movie poster, funny scene, bright colors",
    "Drama": "drama movie poster, emotional portrait, cinematic",
    "Horror": "horror movie poster, dark atmosphere, scary",
    "Romance": "romance movie poster, romantic scene, soft lighting",
    "Sci-Fi": "sci-fi movie poster, futuristic, space, technology",
    "Thriller": "thriller movie poster, suspenseful, dark mood",
    "Animation": "animated movie poster, colorful, cartoon style",
    "Documentary": "documentary poster, real photo style, informative",
    "Fantasy": "fantasy movie poster, magical, mythical creatures",
    "Mystery": "mystery movie poster, detective, dark shadows",
    "War": "war movie poster, battlefield, soldiers",
    "Western": "western movie poster, cowboy, desert",
    "Music": "music movie poster, concert, instruments",
    "Crime": "crime movie poster, detective, noir style",
}
# Genre whose style is used when a movie has no genres at all.
EMPTY_GENRES_STYLE_OF = "Drama"
# Style for a primary genre that has no entry above.
GENERIC_STYLE = "cinematic movie poster"
PROMPT_SUFFIX = ", movie poster art, detailed, professional"


def percent_encode(s: Column | str) -> Column:
    """Percent-encode text as UTF-8, leaving only ``A-Za-z0-9_.-~/`` bare.

    Spark's ``url_encode`` is form encoding: it writes a space as ``+``,
    leaves ``*`` bare and encodes ``~`` and ``/``. Four rewrites turn it into
    path encoding (a literal ``+`` is already ``%2B``, so every ``+`` left is a
    space).
    """
    col = F.col(s) if isinstance(s, str) else s
    e = F.url_encode(col)
    e = F.replace(e, F.lit("+"), F.lit("%20"))
    e = F.replace(e, F.lit("*"), F.lit("%2A"))
    e = F.replace(e, F.lit("%7E"), F.lit("~"))
    return F.replace(e, F.lit("%2F"), F.lit("/"))


def poster_seed(title: Column | str) -> Column:
    """Stable per-title seed: first 8 hex digits of md5(title) mod 1,000,000."""
    col = F.col(title) if isinstance(title, str) else title
    return F.conv(F.substring(F.md5(col), 1, 8), 16, 10).cast("bigint") % F.lit(1_000_000)


def genre_style(genres: Column | str, styles: dict[str, str] | None = None) -> Column:
    """Style phrase for a raw genre string, by its first token."""
    styles = GENRE_STYLES if styles is None else styles
    style_map = F.create_map(*[F.lit(x) for kv in styles.items() for x in kv])
    first = primary_genre(genre_tokens(genres))
    empty_style = styles.get(EMPTY_GENRES_STYLE_OF, GENERIC_STYLE)
    return F.when(first.isNull(), F.lit(empty_style)).otherwise(
        F.coalesce(F.try_element_at(style_map, first), F.lit(GENERIC_STYLE))
    )


def fallback_poster_url(
    title: Column | str,
    genres: Column | str,
    base: str = DEFAULT_POSTER_BASE,
    styles: dict[str, str] | None = None,
) -> Column:
    """Generated-poster address for a title and its raw genre string."""
    t = F.col(title) if isinstance(title, str) else title
    prompt = F.concat(search_key(t), F.lit(", "), genre_style(genres, styles), F.lit(PROMPT_SUFFIX))
    return F.concat(
        F.lit(base.rstrip("/") + "/prompt/"),
        percent_encode(prompt),
        F.lit("?width=500&height=750&seed="),
        poster_seed(t).cast("string"),
        F.lit("&nologo=true"),
    )


def poster_url_sql(title: str, genres: str, base: str = DEFAULT_POSTER_BASE) -> str:
    """The generated-poster address as a DuckDB SQL expression, for test SQL."""
    whens = " ".join(f"WHEN '{g}' THEN '{st}'" for g, st in GENRE_STYLES.items())
    style = (
        f"CASE WHEN {genres} IS NULL OR {genres} = '' THEN '{GENRE_STYLES[EMPTY_GENRES_STYLE_OF]}' "
        f"ELSE CASE split_part({genres}, '|', 1) {whens} ELSE '{GENERIC_STYLE}' END END"
    )
    key = rf"regexp_replace(split_part({title}, '(', 1), '^\s+|\s+$', '', 'g')"
    seed = f"CAST(CAST('0x' || substr(md5({title}), 1, 8) AS BIGINT) % 1000000 AS VARCHAR)"
    prompt = f"{key} || ', ' || {style} || '{PROMPT_SUFFIX}'"
    return (
        f"'{base.rstrip('/')}/prompt/' || replace(url_encode({prompt}), '%2F', '/') "
        f"|| '?width=500&height=750&seed=' || {seed} || '&nologo=true'"
    )
