"""Render the comparison report as one Markdown page per results directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.functions.text import (
    count_text,
    duration_text,
    format_fixed_point,
    money_text,
)
from shoptally.operators.reconcile import COMPARED_MEASURES, SIDES
from shoptally.schemas import DIMENSIONS

NO_RECORDS_MESSAGE = "There are no run records here yet."

_NULL_VALUE_LABEL = "n/a"
_NULL_KEY_LABEL = "*null*"
_TIMING_HEADERS = ("mode", "master", "wall clock", "rows", "file")
_COMPARISON_HEADERS = (
    *(f"{name} {side}" for name in COMPARED_MEASURES for side in ("local", "cluster")),
    "status",
)


def render_markdown_pages(
    timings: DataFrame, comparison: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Render one ``markdown`` page per directory from the comparison job's three tables.

    A page shows only a directory's latest runs, so its length does not grow with the run count.
    """
    mode, master, file_name = map(_escape_markdown, ("run_mode", "master", "file_name"))
    timing_rows = timings.select(
        "results_dir",
        F.lit("timings").alias("section"),
        "place",
        _render_table_row([mode, master, "duration_text", "rows_text", file_name]),
    )
    formatted_measures = [
        (money_text if measure == "revenue" else count_text)(F.col(f"{side}_{measure}"))
        for measure in COMPARED_MEASURES
        for side in SIDES
    ]
    comparison_rows = comparison.select(
        "results_dir",
        F.col("dimension").alias("section"),
        "group_key",
        _render_table_row(
            [
                F.coalesce(_escape_markdown("group_key"), F.lit(_NULL_KEY_LABEL)),
                *formatted_measures,
                "status",
            ]
        ),
    )
    conclusions = verdicts.select(
        "results_dir", F.lit("verdict").alias("section"), _render_conclusion()
    )
    lines = timing_rows.unionByName(comparison_rows, True).unionByName(
        conclusions, True
    )

    section_headers = {
        "timings": _render_table_header("Latest runs", _TIMING_HEADERS),
        **{
            name: _render_table_header(f"By {name}", [name, *_COMPARISON_HEADERS])
            for name in DIMENSIONS
        },
        "verdict": "## Verdict\n\n",
    }
    pages = lines.groupBy("results_dir").agg(
        *(
            _render_section(name, header).alias(name)
            for name, header in section_headers.items()
        )
    )
    return pages.select("results_dir", _render_page(*section_headers).alias("markdown"))


def render_empty_page() -> Column:
    """Render the page for a ``results_dir`` with no run records."""
    return _render_page(F.lit(NO_RECORDS_MESSAGE))


def page_file_name() -> Column:
    """Build a page's file name from a sanitized suffix of ``results_dir`` and the path's hash."""
    path_suffix = F.right(
        F.regexp_replace("results_dir", "[^A-Za-z0-9]+", "-"), F.lit(60)
    )
    return F.format_string("runs-%s-%.32s.md", path_suffix, F.sha2("results_dir", 256))


def extract_page_stats(pages: DataFrame) -> DataFrame:
    """Replace the ``text`` of stored pages with counts and values parsed from the Markdown."""

    def extract_match(pattern: str) -> Column:
        return F.nullif(F.regexp_extract("text", f"(?dm){pattern}", 1), F.lit(""))

    def count_table_rows(title: str) -> Column:
        table_body = extract_match(rf"^## {title}\n\n.*\n.*((?:\n.+)*+)")
        return F.zeroifnull(F.regexp_count(table_body, F.lit("\n"))).cast("long")

    stat_columns = {
        "no_data": F.col("text").endswith(f"\n\n{NO_RECORDS_MESSAGE}\n"),
        "timing_rows": count_table_rows("Latest runs"),
        "right_mode": F.lower(extract_match("^- (Cluster|Yarn) run: ")),
        **{f"{name}_rows": count_table_rows(f"By {name}") for name in DIMENSIONS},
        "local_rows": F.translate(
            extract_match(r"^\| local \|.* \| ([0-9,]+) \| .*json \|$"), ",", ""
        ),
        "matches": F.regexp_count("text", F.lit(r"(?dm) \| match \|$")),
    }
    page_stats = pages.withColumns(stat_columns).drop("text")
    return page_stats.withColumn("local_rows", F.col("local_rows").cast("long"))


def _render_page(*sections: Column | str) -> Column:
    return F.concat_ws(
        "\n\n",
        F.concat(F.lit("# Runs in "), _escape_markdown("results_dir")),
        *sections,
    )


def _render_section(name: str, header: str) -> Column:
    """Aggregate a section's sorted lines under its header, or return null if it has no lines."""
    lines = (
        f"collect_list(if(section = '{name}', struct(place, group_key, line), NULL))"
    )
    body = F.array_join(F.sort_array(F.expr(lines))["line"], "\n")
    return F.when(body != "", F.concat(F.lit(header), body))


def _render_table_header(title: str, columns: Sequence[str]) -> str:
    return f"## {title}\n\n| {' | '.join(columns)} |\n|{'---|' * len(columns)}\n"


def _render_table_row(cells: Sequence[Column | str]) -> Column:
    return F.concat(
        F.lit("| "), F.concat_ws(" | ", *map(_format_nullable, cells)), F.lit(" |")
    ).alias("line")


def _escape_markdown(column: str) -> Column:
    """Escape text so it cannot end a table cell or row, or be mistaken for the null key label."""
    return F.regexp_replace(F.translate(column, "\r\n", "  "), r"[\\|*]", r"\\$0")


def _render_conclusion() -> Column:
    values = {
        "Local run": duration_text(F.col("local_sec")),
        "%s run": duration_text(F.col("cluster_sec")),
        "Faster": F.col("faster"),
        "Local time over cluster time": format_fixed_point(F.col("ratio"), 2),
        "Percent of time saved": format_fixed_point(F.col("saved_percent"), 1),
        "Keys that do not match": count_text(F.col("mismatches")),
    }
    labels = (
        F.format_string(f"- {label}: ", F.initcap("right_mode")) for label in values
    )
    items = (
        F.concat(label, _format_nullable(value))
        for label, value in zip(labels, values.values())
    )
    return F.concat_ws("\n", *items).alias("line")


def _format_nullable(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(_NULL_VALUE_LABEL))
