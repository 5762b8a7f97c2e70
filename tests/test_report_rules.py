"""Example-based and property-based tests for the report parsing rules. All documents are synthetic."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import plain_model
from tests.support.build import create_df, make_report, report_xml
from tests.support.compare import rows
from wipeledger.functions import times, values, xml_tree
from wipeledger.functions.fields import TRUNCATED_USER_FIELDS
from wipeledger.operators.records import explode_records
from wipeledger.sources.reports import PREFIX_SETTING, parse_distinct_reports


def flatten_xml(xml: str) -> dict:
    root, _ = xml_tree.parse(f"<root>{xml}</root>")
    return xml_tree.resolve_values_by_path(xml_tree.leaves(root))


@pytest.mark.parametrize(
    ("name", "tag"),
    [
        ("a b.c", "a_b_c"),
        ("3 imei", "imei_3"),
        ("14_meid", "_meid41"),
        ("Größe", "Größe"),
    ]
    + [
        (name, None) for name in ("7", "", "a/b", "sim:slot", "-lot", "2024 lot", "a\n")
    ],
)
def test_converts_name_to_tag(name, tag):
    assert xml_tree.tag_for_name(name) == tag


@pytest.mark.parametrize(
    ("xml", "fields"),
    [
        ("<a>1</a><entry name='A'>2</entry>", {"a": "2"}),
        ("<a>1</a><a/>", {"a": None}),
        (
            "<s><a>P</a><k/></s><s><a>Q</a><k>x</k><d>y</d></s>",
            {"s.a": "P", "s.k": None, "s.d": "y"},
        ),
        (
            "<x name='y'>007</x><entry name='a/b'>1</entry><entry name=''>2</entry>",
            {"x": "007", "entry": "2"},
        ),
        (
            "<a> x &amp;lt; <!-- c --><![CDATA[<b>]]> </a><entries name='z'/>",
            {"a": " x &lt; <b> ", "z": None},
        ),
    ],
)
def test_duplicate_paths_resolve_to_last_leaf_and_first_subtree(xml, fields):
    assert flatten_xml(xml) == fields


def test_nesting_depth_is_not_limited():
    xml = "<n>" * 5000 + "x" + "</n>" * 5000
    assert flatten_xml(xml) == {".".join("n" * 5000): "x"}
    assert xml_tree.serialize_element(xml_tree.parse(xml)[0]) == xml


def elements_around(content):
    tags = st.sampled_from(
        [
            "a",
            "A",
            "b",
            "a.b",
            "entry name='a'",
            "entries name='b'",
            "entry name='1 a'",
            "entry",
        ]
    )
    element = st.builds(
        lambda tag, inner: f"<{tag}>{inner}</{tag.split()[0]}>", tags, content
    )
    return st.lists(element, max_size=4).map("".join)


random_xml = st.recursive(
    st.sampled_from(["", "1", "2", " ", "&#13;&lt;"]), elements_around, max_leaves=25
)


@given(random_xml)
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
def test_flattening_random_trees_matches_reference_model(xml):
    leaves = plain_model.extract_leaves(
        plain_model.get_child_elements(
            plain_model.parse_xml_root(f"<root>{xml}</root>")
        )
    )
    leaves_by_path = plain_model.group_by(leaves, lambda leaf: leaf[0])
    assert list(flatten_xml(xml).items()) == [
        min(group, key=lambda leaf: leaf[2])[:2] for group in leaves_by_path.values()
    ]


@given(random_xml)
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
def test_element_serialization_round_trips(xml):
    document = f"<r xmlns:n='urn:x' n:a='&quot;&#10;'>{xml}<n:b>&amp;</n:b>tail</r>"
    root, _ = xml_tree.parse(document)
    reparsed, _ = xml_tree.parse(xml_tree.serialize_element(root))
    assert [
        (node.tag, node.attrib, node.text, node.tail) for node in reparsed.iter()
    ] == [(node.tag, node.attrib, node.text, node.tail) for node in root.iter()]


def test_disks_match_by_type_and_later_values_override(spark):
    typed = [{"target": {"type": "t"}}]
    untyped = [{"state": "x"}]
    cases = [
        (typed, [], {}),
        (typed, [{"type": "other"}], {"disk.type": "other"}),
        (typed, [{"type": "T"}, {"serial": "no type"}], {}),
        (untyped, [{"type": None}, {"type": "t"}], {}),
        (
            [{"target": {"type": None}}],
            [{"type": None, "v": "1"}, {"type": "t"}],
            {"disk.type": None, "disk.v": "1"},
        ),
        (
            typed,
            [{"type": "t", "v": "1", "w": "2"}, {"type": "t", "v": None}],
            {"disk.type": "t", "disk.v": None, "disk.w": "2"},
        ),
    ]
    reports = [
        make_report(report_id, report_xml("doc", erasures, disks))
        for report_id, (erasures, disks, _) in enumerate(cases)
    ]
    records = (
        explode_records(parse_distinct_reports(create_df(spark, "reports", reports)))
        .orderBy("report_id")
        .collect()
    )
    disk_fields = [
        {path: value for path, value in row.fields.items() if path.startswith("disk.")}
        for row in records
    ]
    assert disk_fields == [expected for *_, expected in cases]


def test_section_tags_support_vendor_prefix(spark, setting):
    setting(PREFIX_SETTING, "acme")
    xml = report_xml(disks=[{"type": "t"}]).replace("report_data", "acme_data")
    for section in ("hardware", "erasure", "software"):
        xml = xml.replace(f"{section}_report", f"acme_{section}_report")
    [record] = explode_records(
        parse_distinct_reports(create_df(spark, "reports", [make_report(1, xml)]))
    ).collect()
    assert (record.fields["erasure.state"], record.fields["disk.type"]) == (
        "Successful",
        "t",
    )


def test_twenty_eight_user_fields_are_truncated():
    assert len(set(TRUNCATED_USER_FIELDS)) == 28


@pytest.mark.parametrize(
    ("read", "expected"),
    [
        (
            times.local_time,
            {
                "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
                "2023-02-29 00:00:00": None,
                "2024-03-10": None,
            },
        ),
        (
            times.utc_time,
            {
                "2024-03-10T02:00:00-0030": datetime(2024, 3, 10, 2, 30),
                "2024-03-10T02:00:00Z": None,
            },
        ),
        (
            times.stamped_time,
            {"03102024023000": datetime(2024, 3, 10, 2, 30), "13102024023000": None},
        ),
        (
            times.duration_seconds,
            {"100:00:01": 360_001, "10000:00:01": None, "00:00:60": None},
        ),
        (values.whole_number, {"007": 7, "7\n": None, "1" * 19: None}),
        (
            values.passes_luhn_check,
            {
                "000000000000018": True,
                "000000000000091": True,
                "000000000000019": False,
            },
        ),
    ],
)
@pytest.mark.parametrize("ansi", [True, False])
def test_string_parsers_are_strict_and_never_raise(
    spark, setting, read, expected, ansi
):
    setting("spark.sql.ansi.enabled", ansi)
    input_df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("text"))
    assert dict(rows(input_df.select("text", read(F.col("text"))))) == expected
