"""Text extraction from a column of HTML pages.

Pages are generated from templates, so nearly all are simple: tags are well formed, and the target element contains
only text and some inline markup. The fast path handles these pages with a single regex in the JVM. The regex
deliberately rejects anything ambiguous, and only those pages fall back to a Python HTML parser, which is several
times slower. Both paths return the same result.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwether.functions.expressions import evaluated_once, sql_text
from bellwether.functions.html_tree import ParsedPage

_ATTRIBUTE = r"""(?:\s++[\w:-]++(?:="[^"]*+"|='[^']*+'|=[\w.%#-]++(?=[\s>]))?+)"""
_TAG_END = rf"{_ATTRIBUTE}*+\s*+>"
_TEXT = r"[^<]++"
# Elements whose content is not parsed as markup.
_RAW_TEXT_TAGS = "script|style|title|textarea|xmp|iframe|noembed|noframes|plaintext"
_SIMPLE_TAGS = "t[rdh]|tbody|div|span|strong|em|sup|[abi]"
_MARKUP = "|".join(
    [
        r"</[a-zA-Z][\w-]*+>",
        rf"<(?!(?i:{_RAW_TEXT_TAGS})[\s/>])[a-zA-Z][\w-]*+{_ATTRIBUTE}*+\s*+/?>",
        r"<!--(?!-?>)(?:[^-]++|-(?!-))*+-->",
        r"<!(?i:doctype)[^>]*+>",
        rf"(?i:<title{_TAG_END}[^<]*+</title>)",
        *(
            rf"(?i:<{tag}{_TAG_END}(?:[^<]++|<(?!/\s*{tag}))*+</{tag}>)"
            for tag in ("script", "style")
        ),
    ]
)


@dataclass(frozen=True)
class TextSelector:
    """A regex and an equivalent parser fallback for extracting a list of strings from a page."""

    plain_pattern: str
    """Matches simple pages only. Group 1 is the target element, or empty if it is definitely absent."""
    parse: Callable[[ParsedPage], list[str]]
    leading: tuple[str, ...] = ()
    """The values that ``parse`` returns before the target element's text."""


def element_with_class(tag: str, class_name: str) -> TextSelector:
    """Build a selector returning ``[text]`` for the first ``tag`` element with this exact class token, or ``[]``."""
    escaped = re.escape(class_name)
    value_pattern = (
        rf""""(?:[^"]*\s)?{escaped}[\s"]|'(?:[^']*\s)?{escaped}[\s']|{escaped}[\s>]"""
    )
    return TextSelector(
        _first_element_pattern(tag, "class", value_pattern),
        lambda page: page.text_of_first(
            tag, "class", lambda classes: class_name in re.split(r"(?a)\s", classes)
        ),
    )


def element_with_id(tag: str, element_id: str) -> TextSelector:
    """Build a selector returning ``[text]`` for the first ``tag`` element with this exact id, or ``[]``."""
    escaped = re.escape(element_id)
    return TextSelector(
        _first_element_pattern(
            tag, "id", rf""""{escaped}"|'{escaped}'|{escaped}[\s>]"""
        ),
        lambda page: page.text_of_first(tag, "id", lambda value: value == element_id),
    )


def cell_after_label(label: str) -> TextSelector:
    """Build a selector for the table cell that follows ``label``.

    It returns ``[label, text of the next cell]``, ``[label]`` if no cell follows, or ``[]`` if the label is missing.
    """
    label_candidate = (
        "".join(rf"(?:{re.escape(char)}|&#?\w+;?)" for char in label) + r"(?:<|\z)"
    )
    non_label = rf"(?:(?!{label_candidate}){_TEXT}|{_MARKUP})"
    label_cell = rf"<(?i:td){_TAG_END}{re.escape(label)}(?=<)"
    after_label = rf"(?:(?!<(?i:td)[\s/>]){non_label})*+({_simple_element_pattern('td')})(?:{label_cell}|{non_label})*+"
    return TextSelector(
        rf"\A(?:(?!{label_cell}){non_label})*+(?:{label_cell}{after_label})?+\z",
        lambda page: page.label_and_value(label),
        leading=(label,),
    )


def extract_texts(pages_df: DataFrame, **selectors: TextSelector) -> DataFrame:
    """Replace the ``html`` column with one string array per selector, stripping tags and decoding entities."""
    extractors = [selector.parse for selector in selectors.values()]

    @F.arrow_udf("array<array<string>>")
    def parse(htmls: pa.Array) -> pa.Array:
        parsed_pages = (
            None if html is None else ParsedPage(html) for html in htmls.to_pylist()
        )
        texts = [
            page and [extract(page) for extract in extractors] for page in parsed_pages
        ]
        return pa.array(texts, pa.list_(pa.list_(pa.string())))

    regex_df = evaluated_once(
        pages_df,
        **{
            name: F.expr(_regex_extract_sql(selector))
            for name, selector in selectors.items()
        },
    )
    needs_fallback = " OR ".join(f"{name} IS NULL" for name in selectors)
    parsed_df = evaluated_once(
        regex_df, parsed=parse(F.expr(f"if({needs_fallback}, html, NULL)"))
    )
    output_columns = {
        name: F.expr(f"coalesce({name}, parsed[{index}])")
        for index, name in enumerate(selectors)
    }
    return parsed_df.withColumns(output_columns).drop("html", "parsed")


def _regex_extract_sql(selector: TextSelector) -> str:
    """Build the SQL for the selector's regex fast path. It evaluates to null if the page needs the parser."""
    without_tags = (
        f"regexp_replace(element, {sql_text(rf'</?[a-zA-Z]++{_TAG_END}')}, '')"
    )
    text = f"replace(replace({without_tags}, '&nbsp;', '\N{NO-BREAK SPACE}'), '&amp;', '&')"
    array_items = ", ".join([*map(sql_text, selector.leading), text])
    matches = (
        f"regexp_extract_all(coalesce(html, ''), {sql_text(selector.plain_pattern)}, 1)"
    )
    return f"get(transform({matches}, element -> if(element = '', array(), array({array_items}))), 0)"


def _first_element_pattern(tag: str, attribute: str, value_pattern: str) -> str:
    """Build a regex that skips to the first tag whose attribute matches, or has an entity that might match decoded."""
    prefix = rf"<(?i:{tag}){_ATTRIBUTE}*?\s++(?i:{attribute})="
    candidate = rf"""{prefix}(?:{value_pattern}|"[^"&]*+&|'[^'&]*+&)"""
    return rf"\A(?:{_TEXT}|(?!{candidate})(?:{_MARKUP}))*+(?:\z|(?={prefix}(?:{value_pattern}))({_simple_element_pattern(tag)}))"


def _simple_element_pattern(tag: str) -> str:
    """Build a regex for an element with text, ``&nbsp;``, ``&amp;`` and up to three levels of balanced simple tags."""
    content = simple_text = r"[^<&]++|&nbsp;|&amp;"
    for depth in range(3):
        group_name = f"inner{depth}"
        content = rf"{simple_text}|<(?<{group_name}>{_SIMPLE_TAGS}){_TAG_END}(?:{content})*+</\k<{group_name}>>"
    return rf"<(?i:{tag}){_TAG_END}(?:{content})*+</(?i:{tag})>"
