"""Tests that response parsing avoids per-tag Python calls and per-response conversions."""

import cProfile
from tests.support.compare import rows
from wipeledger.functions import xml_tree


def test_response_splitting_call_count_does_not_grow_with_tag_count():
    def count_calls(num_tags: int) -> int:
        document = (
            f"<root>{f'<report>{"<a>1</a>" * num_tags}</report>' * 3}</root>".encode()
        )
        with cProfile.Profile() as profile:
            children = list(xml_tree.iter_root_children(document))
        assert list(map(len, children)) == [num_tags] * 3
        return sum(entry.callcount for entry in profile.getstats())

    assert count_calls(200) < 2 * count_calls(1)
