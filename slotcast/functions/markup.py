"""Extract the text of matching elements from fetched HTML pages.

SQL regular expressions cannot handle nested elements or entities, so this step runs as a Python
Arrow UDF. The parser does not build a DOM and exits early once it has the requested items.
"""

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+"""
_NON_RENDERED = "|".join(
    [
        r"<!--.*?(?:-->|\Z)",
        rf"<script(?=[\s/>]){_ATTRIBUTES}>.*?(?:</script(?=[\s/>])[^>]*>|\Z)",
        rf"<style(?=[\s/>]){_ATTRIBUTES}>.*?(?:</style(?=[\s/>])[^>]*>|\Z)",
    ]
)
_DIV = rf"<(?P<end>/?)div(?=[\s/>])(?P<attributes>{_ATTRIBUTES})>"
_OTHER_TAG = rf"</?[a-z][^\s/>]*+{_ATTRIBUTES}>|<[!?/a-z][^>]*+>?"
_TEXT = r"(?:[^<]++|<(?![!?/a-z]))++"
_FLAGS = re.IGNORECASE | re.DOTALL | re.ASCII

_TOKEN = re.compile(rf"(?P<text>{_TEXT})|{_DIV}|{_NON_RENDERED}|{_OTHER_TAG}", _FLAGS)
_NEXT_DIV = re.compile(
    rf"(?:{_TEXT}|{_NON_RENDERED}|(?!<div[\s/>])(?:{_OTHER_TAG}))*+{_DIV}", _FLAGS
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", _FLAGS
)


def _get_attribute(tag: re.Match, wanted: str) -> str:
    for name, *value in _ATTRIBUTE.findall(tag["attributes"]):
        if name.lower() == wanted:
            return html.unescape("".join(value))
    return ""


def _is_self_closing(attributes: str) -> bool:
    """Return whether the tag has a trailing slash that is not part of an unquoted value."""
    if not attributes.endswith("/"):
        return False
    return all(
        match.end() < len(attributes) for match in _ATTRIBUTE.finditer(attributes)
    )


def _tokens_from_div(page: str, div_id: str) -> Iterator[re.Match]:
    """Iterate over tag and text tokens, starting at the first div with id ``div_id``."""
    div = _NEXT_DIV.match(page)
    while div and _get_attribute(div, "id") != div_id:
        div = _NEXT_DIV.match(page, div.end())
    return _TOKEN.finditer(page, div.start("end") - 1 if div else len(page))


def find_item_texts(
    page: str, container_id: str, item_class: str, max_items: int
) -> list[str]:
    """Return the text of the first ``max_items`` divs with class ``item_class``.

    Only the first div with id ``container_id`` is searched. Each item's text nodes are unescaped,
    stripped and concatenated without a separator.
    """
    texts: list[str] = []
    open_items: dict[int, int] = {}
    depth = 0
    for token in _tokens_from_div(page, container_id):
        text, closing_slash, attributes = token.groups()
        if text:
            for item_index in open_items.values():
                texts[item_index] += html.unescape(text).strip()
        if attributes is None:
            continue
        if not closing_slash:
            depth += 1
            is_candidate = depth > 1 and len(texts) < max_items
            if is_candidate and item_class in _get_attribute(token, "class").split():
                open_items[depth] = len(texts)
                texts.append("")
        if closing_slash or _is_self_closing(attributes):
            open_items.pop(depth, None)
            depth -= 1
            if depth == 0 or (len(texts) == max_items and not open_items):
                break
    return texts


def extract_item_texts(
    pages: Column, container_id: str, item_class: str, max_items: int
) -> Column:
    """Apply ``find_item_texts`` to a column of pages. A null page yields an empty array."""

    @arrow_udf("array<string>")
    def extract_batch(batch: pa.Array) -> pa.Array:
        item_texts = [
            find_item_texts(page or "", container_id, item_class, max_items)
            for page in batch.to_pylist()
        ]
        return pa.array(item_texts, pa.list_(pa.string()))

    return extract_batch(pages)
