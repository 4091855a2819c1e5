"""Other forms of one tagged item: a masked copy, and flat rows for linked tables.

Like :mod:`kvshift.functions.json_trees`, the functions see one item at a time and know nothing of Spark.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

from kvshift.functions.json_trees import Number, parse_object, render, tag_of

NUMBER_TEXT = re.compile(r"-?[0-9]+(\.[0-9]+)?")

OPEN_MEMBERS = frozenset({
    "useCaseId", "state", "DOCUMENT_DOMAIN", "MIME_TYPE", "storageType", "marketplaceId", "marketplaceTimeZone",
    "invoiceCreationDate", "invoiceDate", "invoiceType", "Flavor", "documentType", "groupIdDomain", "domain", "source",
})
"""Members whose text names a kind, place or date and identifies nobody."""

ROOT_TABLE = "requests"


def mask_text(text: str, salt: str) -> str:
    return hashlib.sha256(f"{salt}:{text}".encode("utf-8", "replace")).hexdigest()


def mask_value(value, salt: str, name: str = "", owner: str = ""):
    """A value with its strings replaced by their salted digests.

    ``name`` is the member that holds it and ``owner`` the member around that one.  Empty strings, number text
    under ``n`` and the text of :data:`OPEN_MEMBERS` stay.
    """
    if isinstance(value, dict):
        return {k: mask_value(v, salt, k, name) for k, v in value.items()}
    if isinstance(value, list):
        return [mask_value(v, salt) for v in value]
    if not isinstance(value, str) or not value:
        return value
    if name == "n" and NUMBER_TEXT.fullmatch(value) or name == "s" and owner in OPEN_MEMBERS:
        return value
    return mask_text(value, salt)


def mask_item(text: str, salt: str) -> str | None:
    item = parse_object(text)
    return None if item is None else render(mask_value(item, salt))


def _plain(value):
    """The text of a tagged string or number; anything else stays as it is."""
    tag = tag_of(value)
    return value[tag] if tag in ("s", "n") and isinstance(value[tag], (str, Number)) else value


def _children(value, tag: str):
    """The content of a tagged map or list; None if it has none."""
    inner = value[tag] if tag_of(value) == tag else None
    return inner if inner and isinstance(inner, dict if tag == "m" else list) else None


def table_rows(item: dict) -> Iterator[tuple[str, str, str]]:
    """``(table, position, row)`` of an item and of each element of its lists, each a flat JSON object.

    A row names its values by the members that lead to them through maps, joined by dots; dots inside names
    are escaped.  Non-empty lists are left out: their elements are rows of the table named for the list.
    """
    todo = [((), (), item)]
    while todo:
        table, position, members = todo.pop()
        row = {}
        inside = [((), members)]
        while inside:
            path, held = inside.pop()
            for name, value in held.items():
                at = (*path, name.replace(".", "\\."))
                below, elements = _children(value, "m"), _children(value, "l")
                if below:
                    inside.append((at, below))
                elif elements:
                    for i, element in enumerate(elements):
                        where = (*table, *at), (*position, str(i))
                        content = _children(element, "m")
                        if content:
                            todo.append((*where, content))
                        else:
                            yield ".".join(where[0]), ".".join(where[1]), render({"value": _plain(element)})
                else:
                    row[".".join(at)] = _plain(value)
        yield ".".join(table) if position else ROOT_TABLE, ".".join(position), render(row)
