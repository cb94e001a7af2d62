"""Line deduplication by site-relative frequency.

A line on a large share of one host's pages is that site's boilerplate, such as a menu or a footer.
The same line is kept as content on a site where it is rare. Lines are counted as 64-bit hashes,
and each site's few frequent hashes are then broadcast to its pages. The texts are not shuffled
unless there are too many sites to broadcast; then they are shuffled once, with skewed sites split.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire import workspace
from moodwire.llm import bisection
from moodwire.llm.texts import WHITE_SPACE, unique_column_name, with_text
from moodwire.operators import joins

MAX_RATIO = 0.01
MIN_PAGES = 5


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def drop_frequent_lines(
    pages: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_copies_once: bool = False,
    count_column: str | None = None,
) -> DataFrame:
    """Remove from each ``text`` the lines found on more than ``max_ratio`` of its host's pages.

    A line must also be on ``min_pages`` pages, since the ratio is unreliable for a tiny host. Lines
    end at ``\\n``, are compared with whitespace trimmed, and count once per page. Blank lines are
    always kept. ``count_column`` names a column to add or replace with the removed line count.

    Every row is a page, even a duplicate, empty or null one. With ``count_copies_once``, a host's
    identical texts count as one page, so a heavily duplicated article is not treated as
    boilerplate. Pages with a null host form one site. All rows and columns are preserved: a null
    text stays null, and a page containing only boilerplate becomes empty.
    """
    site_col, frequent_col, result_col = (
        unique_column_name(pages, n) for n in ("_site", "_frequent", "_verdict")
    )
    pages = pages.withColumn(site_col, F.xxhash64(host))
    hashed_df = pages.select(
        site_col, F.xxhash64("text"), F.transform(_split_lines(), _line_hash)
    )
    hashed_df = hashed_df.toDF("site", "content", "lines")
    pages_to_count = hashed_df.distinct() if count_copies_once else hashed_df
    with workspace.temporary_table(
        _count_pages_per_line(pages_to_count, min_pages)
    ) as counts_df:
        boilerplate_df = workspace.materialize(
            _find_boilerplate_lines(counts_df, max_ratio)
        )

    joined_df = joins.lookup_join(
        pages, boilerplate_df.toDF(site_col, frequent_col), [site_col], "left"
    )
    filtered_df = joined_df.withColumn(
        result_col, _filter_page_lines(F.col(frequent_col))
    )
    content_lines = F.col(result_col)["kept"]
    num_dropped = F.zeroifnull(F.col(result_col)["dropped"])
    cleaned_text = F.when(num_dropped > 0, F.array_join(content_lines, "\n")).otherwise(
        F.col("text")
    )
    cleaned_df = with_text(filtered_df, cleaned_text)
    if count_column:
        cleaned_df = cleaned_df.withColumn(count_column, num_dropped.cast("bigint"))
    return cleaned_df.drop(site_col, frequent_col, result_col)


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(WHITE_SPACE)))


def _count_pages_per_line(hashed_df: DataFrame, min_pages: int) -> DataFrame:
    """Count pages per site and line. A blank line is added to every page to get the site total."""
    lines = F.array_union("lines", F.array(_line_hash(F.lit(""))))
    counts_df = (
        hashed_df.select("site", F.explode(lines).alias("line"))
        .groupBy("site", "line")
        .count()
    )
    return counts_df.filter(F.col("count") >= min_pages)


def _find_boilerplate_lines(counts_df: DataFrame, max_ratio: float) -> DataFrame:
    """Return a sorted array of frequent line hashes for each site.

    Regardless of site size, there are fewer of them than lines in ``1 / max_ratio`` average pages.
    """
    is_blank = F.col("line") == _line_hash(F.lit(""))
    totals_df = counts_df.filter(is_blank).select("site", F.col("count").alias("total"))
    return (
        joins.lookup_join(counts_df.filter(~is_blank), totals_df, ["site"])
        .filter(F.col("count") / F.col("total") > max_ratio)
        .groupBy("site")
        .agg(F.sort_array(F.collect_list("line")).alias("frequent"))
    )


def _filter_page_lines(frequent_hashes: Column) -> Column:
    """Return a page's ``kept`` lines and ``dropped`` count; null if its site has no boilerplate."""

    def null_if_frequent(line: Column, line_hash: Column) -> Column:
        return F.when(~bisection.contains(frequent_hashes, line_hash), line)

    def mask_lines(lines: Column) -> Column:
        return F.zip_with(lines, F.transform(lines, _line_hash), null_if_frequent)

    def build_result(lines: Column) -> Column:
        num_dropped = F.size(F.filter(lines, F.isnull))
        return F.struct(
            F.filter(lines, F.isnotnull).alias("kept"), num_dropped.alias("dropped")
        )

    # Transforming a single-element array ensures that each step is evaluated only once.
    results = F.transform(
        F.transform(F.array(_split_lines()), mask_lines), build_result
    )
    return F.when(frequent_hashes.isNotNull(), results[0])
