"""Display-ready feed cards and caller palettes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.functions import display as disp


def feed_cards(feed: DataFrame, palette: Mapping[str, str] | None = None) -> DataFrame:
    """One HTML card per feed row with its colour, darker shade, label and escaped texts.

    Texts are escaped before they enter the markup, a missing title or
    source prints as nothing, and only http(s) urls become links.
    """
    color = disp.category_color(F.col("category"), palette)
    cards = feed.select(
        "category", "rank",
        color.alias("color"),
        disp.darken_color(color).alias("dark_color"),
        disp.category_label(F.col("category")).alias("label"),
        disp.html_escape(F.col("title")).alias("title_text"),
        disp.html_escape(disp.description_or_default(F.col("description"))).alias("description_text"),
        disp.html_escape(F.col("source")).alias("source_text"),
        "time_ago",
        disp.safe_link(F.col("url")).alias("link"),
    )
    # An article element whose colours are custom properties, left to the page's style sheet.
    heading = F.when(F.col("link").isNull(), F.col("title_text")).otherwise(
        F.format_string('<a href="%s">%s</a>', disp.html_escape(F.col("link")), F.col("title_text"))
    )
    html = F.format_string(
        '<article style="--accent:%s;--shade:%s"><header>%s</header><small>%s | %s | %s</small><blockquote>%s</blockquote></article>',
        "color", "dark_color", heading, disp.html_escape(F.col("label")), "source_text",
        F.coalesce(disp.html_escape(F.col("time_ago")), F.lit("")), "description_text",
    )
    return cards.withColumn("html", html)


def palette_darken(entries: DataFrame, amount: int = 40) -> DataFrame:
    """Validate caller colours: normalized '#rrggbb' and the darker shade, or nulls."""
    return entries.select(
        "palette", "category", "color",
        disp.normalize_color(F.col("color")).alias("normalized"),
        disp.darken_color(F.col("color"), amount).alias("dark_color"),
    )
