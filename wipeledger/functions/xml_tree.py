"""Per-document helpers that traverse an XML tree inside a task.

Spark's XML reader needs tag names and depth in advance and does not preserve the order of siblings with
different tags. Reports have arbitrary tag names and depth, and element order decides which value takes precedence.
"""

import codecs
import re
import sys
from collections.abc import Buffer, Iterable, Iterator, Sequence
from contextlib import suppress
from xml.etree.ElementTree import (
    Element,
    ParseError,
    TreeBuilder,
    XMLParser,
    fromstring,
    tostring,
)
from xml.parsers import expat

GENERIC_TAGS = ("entry", "entries")
CHUNK_BYTES = 2**16

# Characters allowed in an XML 1.0 name, excluding the colon.
_NAME_START = (
    r"A-Z_a-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02ff\u0370-\u037d\u037f-\u1fff\u200c-\u200d"
    r"\u2070-\u218f\u2c00-\u2fef\u3001-\ud7ff\uf900-\ufdcf\ufdf0-\ufffd\U00010000-\U000effff"
)
_XML_NAME_PATTERN = re.compile(
    rf"[{_NAME_START}][{_NAME_START}\-.0-9\u00b7\u0300-\u036f\u203f-\u2040]*"
)

# A leaf's path, its text, and the number of leaves that precede its parent's start tag.
Leaf = tuple[str, str | None, int]


def parse(text: str) -> tuple[Element | None, str | None]:
    """Parse a document and return `(root, None)`, or `(None, error message)` if it is malformed."""
    try:
        return fromstring(text), None
    except ParseError as error:
        return None, str(error)


def iter_root_children(document: Buffer) -> Iterator[Element]:
    """Yield each fully parsed child of a UTF-8 document's root; raise `ParseError` on reaching malformed XML.

    Yielded children are detached from the root, so the full tree is never held in memory.
    """
    for event, root in _tag_events(memoryview(document)):
        completed = root[:] if event == "end" else root[:-1]
        del root[: len(completed)]
        yield from completed


def iter_children_until_error(document: Buffer) -> Iterator[Element]:
    """Yield the root's children that are complete before the first parse error."""
    with suppress(ParseError):
        yield from iter_root_children(document)


def _tag_events(document: memoryview) -> Iterator[tuple[str, Element]]:
    """Yield `(event, root)` after each chunk: `end` if the root's last child is known to be complete, else `start`.

    Emitting an event for every tag would add over 50% to the parsing cost.
    """
    builder = TreeBuilder()
    # Nest the root in a wrapper element so that it is accessible before parsing finishes.
    wrapper = builder.start("holder", {})
    parser = XMLParser(target=builder)
    chunks = (
        document[start : start + CHUNK_BYTES]
        for start in range(0, len(document), CHUNK_BYTES)
    )
    try:
        # Decode first: given bytes, the parser would use the declared encoding, which no longer applies to stored text.
        for chunk in codecs.iterdecode(chunks, "utf-8"):
            parser.feed(chunk)
            if len(wrapper):
                yield "start", wrapper[0]
        parser.close()
    except ParseError:
        # The sentinel is added to the innermost open element: the incomplete child, the root or the wrapper.
        sentinel = builder.start("fault", {})
        yield "end" if wrapper[-1] is sentinel else "start", wrapper[0]
        raise
    yield "end", wrapper[0]


def find_child_offsets(document: bytes, tag: str) -> list[int]:
    """Return the start and end byte offsets of the root's children with this tag; empty if the XML is malformed."""
    parser, offsets, depth = expat.ParserCreate("utf-8", "}"), [], 0

    def handle_event(name: str | None, depth_delta: int) -> None:
        nonlocal depth
        # A child's end offset is the start offset of the next parser event.
        if depth == 1 and len(offsets) % 2:
            offsets.append(parser.CurrentByteIndex)
        if depth == 1 and name == tag:
            offsets.append(parser.CurrentByteIndex)
        depth += depth_delta

    parser.StartElementHandler = lambda name, _: handle_event(name, 1)
    parser.EndElementHandler = lambda _: handle_event(None, -1)
    parser.DefaultHandler = lambda _: handle_event(None, 0)
    try:
        parser.Parse(document, True)
    except expat.ExpatError:
        return []
    return offsets


def serialize_element(element: Element) -> str:
    """Serialize an element as a standalone document. Carriage returns are escaped so that parsing preserves them."""
    element.tail = None
    original_limit = sys.getrecursionlimit()
    # The serializer recurses once per level, and the element count is an upper bound on the depth.
    sys.setrecursionlimit(original_limit + len(list(element.iter())))
    try:
        return tostring(element, encoding="unicode").replace("\r", "&#13;")
    finally:
        sys.setrecursionlimit(original_limit)


def tag_for_name(name: str) -> str | None:
    """Convert a generic node's name to a tag (`3 imei` becomes `imei_3`); return None if the tag is invalid."""
    tag = re.sub(r"[ .]", "_", name)
    prefix, rest = tag[:2], tag[2:]
    if prefix[:1].isdigit():
        tag = rest + "".join(reversed(prefix))
    return tag if _XML_NAME_PATTERN.fullmatch(tag) else None


def resolve_tag(element: Element) -> str:
    """Return the tag used to address an element; for a generic node, derive it from the `name` attribute."""
    tag = element.tag
    name = element.get("name") if tag in GENERIC_TAGS else None
    if name is None:
        return tag
    return name if name.isascii() and name.isidentifier() else tag_for_name(name) or tag


def find_by_path(element: Element, path: Sequence[str]) -> list[Element]:
    """Return all elements that match the tag sequence `path`, in document order."""
    matches = [element]
    for tag in path:
        matches = [
            child for parent in matches for child in parent if resolve_tag(child) == tag
        ]
    return matches


def leaves(nodes: Iterable[Element], prefix: str = "") -> list[Leaf]:
    """Collect the leaves among the sibling `nodes` and their descendants, in document order."""
    leaf_entries = []
    stack = [(iter(nodes), prefix, 0)]
    while stack:
        siblings, path, parent_start = stack[-1]
        for node in siblings:
            if len(node):
                stack.append(
                    (iter(node), f"{path}{resolve_tag(node)}.", len(leaf_entries))
                )
                break
            leaf_entries.append(
                ((path + resolve_tag(node)).lower(), node.text or None, parent_start)
            )
        else:
            stack.pop()
    return leaf_entries


def resolve_values_by_path(leaf_entries: list[Leaf]) -> dict[str, str | None]:
    """Return one value per path. A leaf only overwrites a value that came from within its own parent.

    As a result, the last of repeated leaves takes precedence, but the first of repeated subtrees does.
    """
    values = {path: value for path, value, _ in leaf_entries}
    if len(values) == len(leaf_entries):
        return values
    selected_positions = {}
    for position, (path, value, parent_start) in enumerate(leaf_entries):
        if selected_positions.get(path, parent_start) >= parent_start:
            values[path] = value
            selected_positions[path] = position
    return values


def group_values_by_path(leaf_entries: list[Leaf]) -> dict[str, list[str | None]]:
    """Return all values for each path, in document order."""
    values = {}
    for path, value, _ in leaf_entries:
        values.setdefault(path, []).append(value)
    return values


def parse_outline(text: str, depth: int) -> dict | None:
    """Return the top `depth` levels of a document as dicts of tag, attributes, text and children; None if malformed."""

    def to_dict(element: Element, levels: int) -> dict:
        children = (
            [to_dict(child, levels - 1) for child in element] if levels > 1 else None
        )
        return {
            "tag": element.tag,
            "attributes": element.attrib,
            "text": element.text,
            "children": children,
        }

    root, _ = parse(text)
    return None if root is None else to_dict(root, depth)
