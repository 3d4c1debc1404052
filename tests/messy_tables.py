"""Generate random tables of synthetic edge-case data for the tests.

Values come from small pools, so that ids collide across formats and timestamps tie. The tables satisfy only
the constraints the real ones guarantee: keys are non-null, and unique except for exact duplicate rows.
"""

import base64
import random
from datetime import datetime, timedelta

from drainfeed.sources.schemas import FEED_SCHEMA
from tests.support import hex_uuid, uuid

MARKUP_FRAGMENTS = [
    *'<p> </p> <br/> <HEAD> </head> <header> </STYLE> <script> </script> < > <> & ; \\ " lt; crack é 😀'.split(),
    *"&lt; &gt; &lt;b&gt; &lt;strong&gt; &LT;I&GT; &lt;head&gt; &lt;/HEAD&gt; &lt;script&gt; &lt;/script&gt;".split(),
    *"&amp; &amp;lt; &amp;gt; &amp;amp;lt; &amp;amp;gt; &nbsp; &amp;nbsp; &quot; &#39; &copy;".split(),
    "<style\ttype=x>",
    "<!doctype\nhtml>",
    "&lt;script\fG&gt;",
    "&lt;!DOCTYPE\vx&gt;",
    " ",
    "  ",
    "\t",
    "\r\n",
    "\N{NO-BREAK SPACE}",
]
LONG_TEXTS = ["é" * 210, "x" * 520, "😀" * 16]
TEXTS = [
    None,
    "",
    " ",
    "Elm Road",
    " elm  road\t",
    'a "b" \\ c\nd',
    "Søndre",
    "\x01",
    *LONG_TEXTS,
]
PIPE_USES = [
    None,
    *",STORM, sanitary ,Combined,FOUNDATION,foundation drain,n/a,NOT APPLICABLE,storm\t".split(
        ","
    ),
]
MATERIALS = [
    None,
    *", ,PVC, pvc ,P.V.C,Lined,LINE,béton,BETON,brick,unknown,blank".split(","),
    "m" * 210,
]
SHAPES = [None, "", "arch", "ARCH ", "round", "rond", "egg", "long", "oval\t"]
AREAS = [None, "", " ", "North", " north ", "Süd", "unknown"]
MEASUREMENTS = [None, 0.0, -1.0, 0.5, 12.25, 200.0, 304.8]
STATUSES = [
    None,
    "",
    "NEW",
    "NEW",
    " new ",
    "UPDATED",
    "Updated",
    "SENT",
    " sent",
    "HOLD",
    "ERROR",
    "NEW\t",
]
INSPECTION_TYPES = ["MACP", "PACP", "LACP"] * 3 + [
    None,
    "",
    " ",
    "MACP ",
    "\tPACP\n",
    "lacp",
    "SO  NAR",
]
PLANNED_DATES = [
    None,
    "",
    " ",
    "2024",
    "2024-02-29",
    "2023-02-29",
    "2024-13-01",
    " 2024-01-02",
    "2024-01-02\n",
    "2024-01-02T",
    "2024-01-02 03:04",
    "2024-01-02t03:04:05",
    "2024-01-02T24:00",
    "2024-01-02T03:04:60",
    "2024-01-02T03:04.5",
    "2024-01-02T03:04:05.120z",
    "2024-01-02 03:04:10.000",
    "2024-01-02T03:04:05.123456789-07:00",
    "2024-01-02T03:04:05.1234567890",
    "2024-01-02 03:04Z",
    "2024-01-02T03:04-00:00",
    "2024-01-02T03:04+18:00",
    "2024-01-02T03:04+18:01",
    "2024-01-02T03:04+05:60",
    "2024-01-02T00:00:00-00:30",
    "2024-01-02Z",
]
CODE_MAPPINGS = {
    "MATERIAL": [
        ("PVC", "PVC"),
        (" pvc", "PVC"),
        ("LINED", "LN"),
        ("Lined ", "CIP"),
        ("Béton", "CP"),
        ("brick", None),
        ("BRICK", "BR"),
        ("UNKNOWN", None),
        ("blank", ""),
        (None, "XXX"),
        (" ", "Z"),
    ],
    "SHAPE": [
        ("ARCH", "A"),
        ("arch", "B"),
        *[("Round", "C")] * 2,
        ("egg", None),
        ("egg", "ZZ"),
        ("long", "L" * 25),
    ],
    "WALL": [
        ("LINED", "LN"),
        ("lined", "EP"),
        ("brick", "BR"),
        ("brick", None),
        ("PVC", "PL"),
    ],
    "OTHER": [("PVC", "X"), ("PVC", None)],
}
# Timestamps near a year boundary and North American daylight saving time transitions.
BASE_TIMESTAMPS = [
    "2024-12-31 23:30",
    "2025-03-09 01:50",
    "2025-03-09 08:40",
    "2025-11-02 07:30",
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    pick = rng.choice

    def make_uuid_variant(number: int) -> str | None:
        common = (
            [uuid(number)] * 8
            + [hex_uuid(number)] * 3
            + [uuid(number).upper(), hex_uuid(number).lower()]
        )
        canonical = uuid(number)
        truncated = hex_uuid(number)[1:]
        malformed = [
            f" {canonical} ",
            f"{canonical}\t",
            f"{{{canonical}}}",
            truncated,
            f"{truncated}\n",
        ]
        return pick(
            [*common, pick(malformed), pick(malformed), pick([None, "", "-", " "])]
        )

    def make_staging_uuid(number: int) -> str | None:
        encoded = base64.b64encode(bytes.fromhex(hex_uuid(number))).decode()
        malformed = pick(
            [
                "abcd",
                "ABCD",
                "abcd\t",
                "abc=",
                "ab=",
                "abcde",
                "ab==",
                "a b",
                "====",
                f"\x01{hex_uuid(number)}",
            ]
        )
        return pick(
            [make_uuid_variant(number)] * 3
            + [hex_uuid(number)] * 3
            + [encoded, encoded[:21] + "B", malformed]
        )

    def make_timestamp() -> datetime | None:
        seconds = pick(
            [
                0,
                0,
                1,
                2,
                4,
                600,
                1200,
                3600,
                rng.randrange(4000),
                86400 * rng.randrange(70),
            ]
        )
        offset = timedelta(seconds=seconds, microseconds=pick([0, 0, 1, 1500]))
        return (
            None
            if rng.random() < 0.1
            else datetime.fromisoformat(pick(BASE_TIMESTAMPS)) + offset
        )

    def make_natural_key() -> str | None:
        prefix = pick(
            [
                "MH",
                "MH",
                "CB",
                "CB",
                "mh",
                "SC-",
                "-",
                "MH0123456789abcde",
                "SC0123456789abcde-1-",
            ]
        )
        return pick(
            [f"{prefix}{rng.randrange(4)}"] * 9
            + [pick([None, "", "MH", "CB", "-", "--1", "MH1 "])]
        )

    def make_foreign_key(max_id: int) -> int | None:
        return None if rng.random() < 0.04 else rng.randrange(max_id + 1)

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    def make_node_id() -> str | None:
        edge_cases = [None, "", "n1", "é", "0123456789abcdef", "0123456789abcdeg"]
        return pick([f"N{rng.randrange(70)}"] * 15 + [pick(edge_cases)])

    def make_feed_row(inspectionid: str) -> dict:
        pools = {
            "string": TEXTS,
            "double": MEASUREMENTS,
            "int": [None, 1, 1950],
            "bigint": [None, 1, 2],
        }
        return {
            name: pick(pools[dtype]) if dtype in pools else make_timestamp()
            for name, dtype in FEED_SCHEMA.items()
        } | {
            "inspectionid": inspectionid,
            "project_sid": pick([make_uuid_variant(rng.randrange(14))] * 12 + ["abcd"]),
            "inspection_type": pick(INSPECTION_TYPES),
            "feed_status": pick(["NEW"] * 10 + STATUSES),
            "drainage_area": pick(AREAS),
        }

    def make_reply(number: int) -> dict:
        endpoint = pick(["PROJECT", "INSPECTION", "INSPECTION", "CHANGE", "CHANGE"])
        sid = (
            uuid(rng.randrange(8, 14))
            if endpoint == "PROJECT"
            else make_uuid_variant(rng.randrange(350))
        )
        return {
            "reply_id": number * 9973,
            "endpoint": endpoint,
            "sid": None if endpoint == "CHANGE" else sid,
            "changeid": make_foreign_key(120) if endpoint == "CHANGE" else None,
            "sent_at": make_timestamp(),
            "replied_at": make_timestamp(),
            "http_status": pick([None, 200, 503]),
            "success": pick([True, True, False, None]),
            "error_text": pick([None, "", "refused", "é\n" * 1100]),
        }

    return {
        "work_history": with_duplicates(
            [
                {
                    "workhistoryoi": number,
                    "wotask_oi": make_foreign_key(60),
                    "facility_oi": make_foreign_key(150),
                    "createdate_dttm": make_timestamp(),
                    "lastupdate_dttm": make_timestamp(),
                    "dr_uuid": make_uuid_variant(rng.randrange(500)),
                }
                for number in range(900)
            ]
        ),
        "work_tasks": [
            {
                "workordertaskoi": number if number < 60 else number + 1,
                "workorder_oi": make_foreign_key(12),
                "tasknumber": pick([None, 1, 2, 10]),
                "assetnumber": pick(TEXTS),
                "wotasktitle": pick(TEXTS),
                "longdescript": pick(
                    [None]
                    + ["".join(rng.choices(MARKUP_FRAGMENTS, k=rng.randrange(25)))] * 15
                ),
                "task_uuid": make_uuid_variant(rng.randrange(14)),
            }
            for number in range(600)
        ],
        "work_orders": [
            {
                "workordersoi": number,
                "wonumber": pick(
                    [None, "", "W1", "W0123456789abc", "Ö0123456789abcde"]
                ),
                "site_oi": pick([58, 58, 58, 58, 57, None]),
                "work_order_uuid": pick([make_uuid_variant(number)] * 5 + ["u" * 120]),
            }
            for number in range(12)
        ],
        "facilities": [
            {
                "facilityoi": number,
                "facilityid": make_natural_key(),
                "facilitytype": pick([1, 1, 2, 4, 4, 8, 8, 10, 10, 10, 10, 3, None]),
                "pipe_oi": make_foreign_key(90),
                "unknfactype": pick([None, *range(1, 10)]),
                "unknfacid": pick([None, "", "U", "u12", "UU3", "x" * 20]),
            }
            for number in range(150)
        ],
        "access_structures": with_duplicates(
            [
                {
                    "structureid": make_natural_key(),
                    "structure_kind": pick(
                        ["MANHOLE"] * 5 + ["CATCHBASIN"] * 4 + ["manhole"]
                    ),
                    "wwtype": pick(PIPE_USES),
                    "neighbourhd": pick(AREAS),
                    "shape": pick(SHAPES),
                    **{name: pick(TEXTS) for name in ("street", "framecover")},
                    **{name: pick(MATERIALS) for name in ("cone", "bench", "channel")},
                    **{
                        name: pick(MEASUREMENTS)
                        for name in ("diameter_fl", "depth_fl", "groundelevat_fl")
                    },
                }
                for _ in range(100)
            ]
        ),
        "drain_pipes": [
            {
                "pipeoi": number,
                "pipeid": pick(
                    [
                        None,
                        "",
                        "PIP",
                        f"pip{number}",
                        f"CBL{number}",
                        "X1",
                        f"PIP0123456789abcde{number}",
                    ]
                ),
                "material": pick(MATERIALS),
                "shape": pick(SHAPES),
                "wwtype": pick(PIPE_USES),
                "usfacilityid": make_node_id(),
                "dsfacilityid": make_node_id(),
                "street": pick(TEXTS),
                "usneighbour": pick(AREAS),
                "yearconst": pick([None, 0, 1900, 1975, 3000]),
                **{
                    f"{end}{level}elev_fl": pick(MEASUREMENTS)
                    for end in ("us", "ds")
                    for level in ("ground", "invert")
                },
                **{
                    name: pick([*MEASUREMENTS, float("nan"), float("inf")])
                    for name in ("diameter_fl", "length_fl")
                },
            }
            for number in range(90)
        ],
        "service_connections": with_duplicates(
            [
                {
                    "connectionid": make_natural_key(),
                    "recordtype": pick(PIPE_USES),
                    "street": pick(TEXTS),
                    "neighbourhd": pick(AREAS),
                    "pipetype": pick(MATERIALS),
                    "pipesize": pick(TEXTS),
                    "pipelength": pick(MEASUREMENTS),
                }
                for _ in range(50)
            ]
        ),
        "code_maps": [
            {"map_name": name, "source_value": value, "target_code": code}
            for name, entries in CODE_MAPPINGS.items()
            for value, code in entries
        ],
        "task_staging": [
            {
                "staging_id": number,
                "task_uuid": make_staging_uuid(rng.randrange(1, 30)),
                "feed_status": pick(STATUSES),
                "wotasktitle": pick(TEXTS),
                "plndstrtdate_dttm": PLANNED_DATES[number % len(PLANNED_DATES)],
                "plndcompdate_dttm": pick(PLANNED_DATES),
            }
            for number in range(100)
        ],
        "inspection_feed": list(
            map(
                make_feed_row,
                sorted(
                    {make_uuid_variant(rng.randrange(350)) or "" for _ in range(500)}
                ),
            )
        ),
        "wr_changes": with_duplicates(
            [
                {
                    "changeid": number,
                    "requestid": pick(
                        [None, "", "WR1", "WR1", "WR1", "WR2", "wr2", "WR2 ", "<&>"]
                    ),
                    "changed_milestone_type": pick(
                        [
                            None,
                            " ",
                            "RECEIVED",
                            " received",
                            "RECEIVED",
                            "DONE",
                            "Done ",
                        ]
                    ),
                    "call_status": pick(
                        [
                            None,
                            None,
                            "",
                            "  ",
                            "\t",
                            "SUCCESS",
                            "success ",
                            "FAILED",
                            " failed",
                        ]
                    ),
                    "call_error": pick([None, "NA", "earlier"]),
                    "changed_milestone_date": make_timestamp(),
                    "created_dt": make_timestamp(),
                    **{
                        f"{name}_lastupdated_dt": make_timestamp()
                        for name in ("status", "milestone", "comm")
                    },
                }
                for number in range(200)
            ]
        ),
        "service_replies": with_duplicates(
            [make_reply(number) for number in range(600)]
        ),
    }
