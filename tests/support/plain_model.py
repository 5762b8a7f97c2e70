"""Pure-Python reference model for reports, responses, exports and settings, written for clarity over speed.

It shares no code with the library and uses a different XML API.
"""

import json
import re
from collections import defaultdict
from datetime import datetime, timezone
from functools import cached_property
from types import SimpleNamespace
from xml.dom import minidom
from xml.parsers import expat

UNIT_TAGS = """
    SERIAL_NUMBER OPERATOR_NAME LOGGED_IN_USER_NAME TIMESTAMP RESULT MESSAGE SOFTWARE_NAME SOFTWARE_VER OEM_NAME
    MODEL_NAME MODEL_REGION_NAME WORKSTATION_NAME STATION_TABLENAME JAILBROKEN LOT_NUMBER REFERENCE_NUMBER
    TRANSACTION_ID FMIP_STATUS COLOR CAPACITY CARRIER CUSTOM_CARRIER SERIAL_NUMBER2 PLATFORM STATUS
    PERFORM_FIRMWARE_CHECK CARRIER_ALIAS
""".split()
DOCUMENT_ID_PATH = "description.document_id"
SERIAL = "erasure.target.serial"
STATE = "erasure.state"
START = "erasure.start_time"
LOCATION, PLACE, COMMENTS = (
    f"user_data.fields.{name}" for name in ("r_location", "r_place", "comments")
)
UNIT_TAG_TO_PATH = {
    "TIMESTAMP": START,
    "CAPACITY": "erasure.target.capacity",
    "STATUS": STATE,
    "SOFTWARE_NAME": "software.operating_system.name",
    "PLATFORM": "software.operating_system.name",
    "SOFTWARE_VER": "software.operating_system.version",
    "OEM_NAME": "hardware.system.manufacturer",
    "MODEL_NAME": "hardware.system.model",
    "MODEL_REGION_NAME": "hardware.system.internal_model",
    "FMIP_STATUS": "hardware.system.find_my_iphone",
    "COLOR": "hardware.system.device_color",
}


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def parse_timestamp_strict(text, fmt="%Y-%m-%d %H:%M:%S"):
    try:
        timestamp = datetime.strptime(text, fmt)
    except (TypeError, ValueError):
        return None
    if timestamp.strftime(fmt) != text:
        return None
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def parse_xml_root(text):
    try:
        return minidom.parseString(text or "").documentElement
    except expat.ExpatError:
        return None


def get_child_elements(node) -> list:
    return [child for child in node.childNodes if child.nodeType == child.ELEMENT_NODE]


def get_node_text(node) -> str:
    return "".join(
        child.data for child in node.childNodes if isinstance(child, minidom.Text)
    )


def name_to_tag(name: str) -> str | None:
    tag = re.sub(
        r"\A(\d)(.?)(.*)",
        r"\3\2\1",
        name.translate({32: "_", 46: "_"}),
        flags=re.DOTALL,
    )
    element = (
        parse_xml_root(f"<{tag}/>")
        if not re.fullmatch("[a-z_]+", tag)
        else SimpleNamespace(tagName=tag)
    )
    return tag if element and element.tagName == tag and ":" not in tag else None


def resolve_tag(node) -> str:
    is_generic = node.tagName in ("entry", "entries") and node.hasAttribute("name")
    return is_generic and name_to_tag(node.getAttribute("name")) or node.tagName


def find(node, path: str) -> list:
    segment, _, remaining_path = path.partition("/")
    matches = [
        child
        for child in get_child_elements(node)
        if segment in ("*", resolve_tag(child))
    ]
    return (
        [descendant for match in matches for descendant in find(match, remaining_path)]
        if remaining_path
        else matches
    )


def extract_leaves(siblings, tags=(), rank=()):
    """Yield (path, value, rank) in document order. Lowest rank takes precedence: later leaves, then earlier subtrees."""
    for position, node in enumerate(siblings, start=1):
        if get_child_elements(node):
            yield from extract_leaves(
                get_child_elements(node), (*tags, resolve_tag(node)), (*rank, position)
            )
        else:
            yield ".".join((*tags, resolve_tag(node))).lower(), get_node_text(
                node
            ) or None, (*rank, -position)


class Report:
    def __init__(self, root, **columns):
        self.root = root
        self.__dict__.update(columns)
        hardware = [
            node
            for node in find(root, "report_data/hardware_report/*")
            if resolve_tag(node) != "disks"
        ]
        section_nodes = {
            ("description", 0): find(root, "report_data/description/*"),
            ("hardware", 0): hardware,
            ("software", 0): find(root, "report_data/software_report/*"),
            ("user_data", 0): find(root, "user_data/*"),
        }
        for section, section_path in (
            ("erasure", "erasure_report/erasures"),
            ("disk", "hardware_report/disks"),
        ):
            for position, node in enumerate(
                find(root, f"report_data/{section_path}/*"), start=1
            ):
                section_nodes[section, position] = get_child_elements(node)
        self.rivals = {
            item: group_by(extract_leaves(nodes, item[:1]), lambda leaf: leaf[0])
            for item, nodes in section_nodes.items()
        }
        self.items = {
            item: {
                path: min(candidates, key=lambda leaf: leaf[2])[1]
                for path, candidates in leaves_by_path.items()
            }
            for item, leaves_by_path in self.rivals.items()
        }
        self.erasures = [
            fields
            for (section, _), fields in self.items.items()
            if section == "erasure"
        ]
        self.disks = [
            fields for (section, _), fields in self.items.items() if section == "disk"
        ]

    def get(self, path: str):
        return self.items[path.split(".")[0], 0].get(path)

    def attached(self, erasure: dict) -> list[dict]:
        target_type = erasure.get("erasure.target.type", 0)
        return [
            disk
            for disk in self.disks
            if len(self.disks) == 1 or disk.get("disk.type", 1) == target_type
        ]

    @cached_property
    def records(self) -> list[dict]:
        leading_sections = [self.items["description", 0], self.items["hardware", 0]]
        trailing_sections = [self.items["software", 0], self.items["user_data", 0]]
        sections_per_record = [
            [erasure, *leading_sections, *self.attached(erasure), *trailing_sections]
            for erasure in self.erasures
        ]
        return [
            {path: value for section in sections for path, value in section.items()}
            for sections in sections_per_record
        ]


def get_non_null_fields(record: dict) -> frozenset:
    return frozenset(field for field in record.items() if field[1] is not None)


def deduplicate_records(items, record=lambda item: item) -> list:
    return [
        group[0]
        for group in group_by(
            items, lambda item: get_non_null_fields(record(item))
        ).values()
    ]


def format_field(record: dict, path: str) -> str:
    return str(record.get(path, "nan"))


def unit_of(record: dict) -> dict:
    unit = dict.fromkeys(UNIT_TAGS, "") | {
        tag: format_field(record, path) for tag, path in UNIT_TAG_TO_PATH.items()
    }
    result = "Pass" if unit["STATUS"] == "Successful" else "Fail"
    return unit | {
        "SERIAL_NUMBER": format_field(record, SERIAL).replace("IMEI:", ""),
        "RESULT": result,
    }


def get_unit_file_name(unit: dict) -> str:
    return f"DATAWIPE_{unit['SERIAL_NUMBER']}_{unit['RESULT']}.xml"


def recover_reports(body: str) -> list[Report]:
    data = body.encode()
    parser = expat.ParserCreate()
    start_offsets = []
    reports = []

    def handle_end_element(tag: str) -> None:
        start = start_offsets.pop()
        if tag == "report" and len(start_offsets) == 1:
            reports.append(
                Report(
                    parse_xml_root(
                        data[start : data.index(b">", parser.CurrentByteIndex) + 1]
                    )
                )
            )

    parser.StartElementHandler = lambda *_: start_offsets.append(
        parser.CurrentByteIndex
    )
    parser.EndElementHandler = handle_end_element
    try:
        parser.Parse(data, True)
    except expat.ExpatError:
        return reports
    return []


def parse_raw_fields(text: str) -> dict:
    raw_fields = {}
    while opening_tag := re.search(r"\n  <([^<>\n]+)>", text):
        value, closing_tag, rest = text[opening_tag.end() :].partition(
            f"</{opening_tag[1]}>"
        )
        if closing_tag:
            raw_fields[opening_tag[1]] = value
        text = rest if closing_tag else value
    return {
        path: None if value in ("None", "") else value
        for path, value in raw_fields.items()
        if value != "nan"
    }


def parse_raw_units(content: str) -> list[dict]:
    lines = content.replace("\r\n", "\n").split("\n")
    units = []
    while "<UNIT>" in lines and "</UNIT>" in (lines := lines[lines.index("<UNIT>") :]):
        end = lines.index("</UNIT>")
        units.append(parse_raw_fields("\n".join(lines[:end])))
        lines = lines[end:]
    return units


def parse_control(control_id: int, control_json: str | None) -> SimpleNamespace:
    try:
        config = json.loads(control_json, parse_constant=int)
    except (TypeError, ValueError):
        config = None
    string_keys = ("report_location", "report_place", "results_path")
    settings = dict.fromkeys(("since", *string_keys, "mode"))
    if not isinstance(config, dict):
        status = "bad_json"
    elif "old_format" not in config or any(
        not isinstance(config.get(key), str) for key in (*string_keys, "report_date")
    ):
        status = "missing_key"
    elif since := parse_timestamp_strict(config["report_date"][:19]):
        status = "valid"
        mode = "fixed" if config["old_format"] == "true" else "raw"
        settings |= {"since": since, "mode": mode} | {
            key: config[key] for key in string_keys
        }
    else:
        status = "bad_date"
    return SimpleNamespace(control_id=control_id, status=status, **settings)


def parse_request(request_id: int, request_xml: str | None) -> SimpleNamespace | None:
    root = parse_xml_root(request_xml)
    if not root or root.tagName != "request" or not find(root, "export-report"):
        return None
    searches = [
        dict(node.attributes.items()) for node in find(root, "export-report/search")
    ]
    for search in searches:
        if (
            search.get("datatype") == "date"
            and search.get("path") == "report.report_date"
        ):
            search["value"] = parse_timestamp_strict(
                search.get("value", "").replace("T", " ")
            )
        elif search.get("datatype") != "string":
            return None
        is_complete = (
            "path" in search
            and search.get("value") is not None
            and search.get("conjunction") == "true"
        )
        if not is_complete or search.get("operator") not in ("eq", "gt", "gte"):
            return None
    options = {
        key: value
        for node in find(root, "export-report/csv-options")
        for key, value in node.attributes.items()
    }
    return SimpleNamespace(
        request_id=request_id,
        searches=searches,
        columns=[
            get_node_text(node)
            for node in find(root, "export-report/reportColumns/columnPath")
        ],
        delimiter=options.get("delimiter") or ",",
        sub_delimiter=options.get("subDelimiter") or "#",
    )


def parse_response(**row) -> SimpleNamespace:
    reports = []
    if row["status_code"] != 200:
        outcome = (
            "no_reports" if "NO REPORTS FOUND" in (row["body"] or "") else "failed"
        )
    elif root := parse_xml_root(row["body"]):
        reports = [
            Report(node)
            for node in get_child_elements(root)
            if node.tagName == "report"
        ]
        outcome = "ok" if reports else "no_reports"
    else:
        outcome = "malformed" if row["body"] else "no_reports"
    records = [record for report in reports for record in report.records]
    return SimpleNamespace(**row, outcome=outcome, reports=reports, records=records)
