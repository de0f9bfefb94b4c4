"""Edge-case input rows. All data is synthetic, and the malformed text is intentional."""

import pyarrow
import pyarrow.parquet
from pyspark.sql.pandas.types import to_arrow_schema

from cartlake.schemas import CART_ADD, ELECTRONICS, PURCHASE, VIEW
from cartlake.sources.feeds import CATALOG_CSV, EVENT_CSV
from cartlake.sources.inputs import INPUT_SCHEMAS, input_path
from tests.builders import number_lines, payload, make_product, make_raw_event, update

_TIMES = [
    None,
    "",
    "2025",
    "10:00:00",
    "2025-02-30 10:00:00",
    "10/01/2025 12:00",
    "2025-01-10",
    "2025-01-10 12:00",
    "1969-12-31T23:59:59.5Z",
    "2025-01-31T22:30:00-03:00",
    "2025-01-09 23:00:00",
    "2025-01-09 22:59:59.999",
    "2025-01-10 23:00:00.001",
]
_PAYLOADS = [
    None,
    "",
    '"',
    "{}",
    "[]",
    "null",
    '[{"product_id": "tv"}]',
    "{'product_id': 'tv'}",
    '{"product_id": "tv"} and more',
    '{"product_id": "tv"}{"product_id": "tv"}',
    '{"product_id": "tv", "device": "", "age": 1}',
    '{"product_id": "tv", "extra": {"age": 3}',
    "\t" + payload(product_id="tv"),
    payload(product_id="tv") + "\t",
    payload(
        product_id="tv",
        device="",
        age="3",
        nps_score=3.0,
        click_seconds=3_000_000_000,
        support_chats=-2,
    ),
    payload(
        product_id="tv",
        device=7,
        os=True,
        region={"city": ["a"]},
        monthly_income_k="2.5",
    ),
    payload(
        product_id="tv", Device="mobile", gender="😀", monthly_income_k=1.005, age=None
    ),
    payload(product_id="tv", gender="ﬀ", monthly_income_k=1e30),
    payload(product_id=""),
    payload(product_id="TV "),
]


def _make_session_events(
    user_id: str, *steps: tuple[str, str], item: str = "tv"
) -> list[tuple]:
    return [
        make_raw_event(
            f"{user_id}-{index}",
            f"2025-01-{time}",
            user=user_id,
            kind=event_type,
            text=payload(product_id=item),
        )
        for index, (event_type, time) in enumerate(steps)
    ]


EDGE_CASE_ROWS = {
    "raw_events": [
        *[
            make_raw_event(f"time-{index}", time, kind=PURCHASE)
            for index, time in enumerate(_TIMES)
        ],
        *[
            make_raw_event(f"text-{index}", text=text)
            for index, text in enumerate(_PAYLOADS)
        ],
        *[make_raw_event("retried", kind=PURCHASE)] * 40,
        make_raw_event(
            "retried",
            " 2025-01-10T09:00:00-03:00 ",
            kind=PURCHASE,
            landed="2025-03-31 23:59:59",
        ),
        make_raw_event(
            "retried",
            kind=PURCHASE,
            text=f" {payload(product_id='tv')} ",
            landed="2025-02-01 00:00:00",
        ),
        make_raw_event("untimed", None),
        make_raw_event("untimed", None, landed="2025-03-02 00:00:00"),
        make_raw_event("late", kind=PURCHASE, user="bea", landed="2025-03-20 00:00:00"),
        make_raw_event("reordered", text=payload(product_id="tv", age=30)),
        make_raw_event("reordered", text=payload(age=30, product_id="tv")),
        make_raw_event("changed", text=payload(product_id="tv", age=31)),
        make_raw_event("changed", user=None, text=payload(product_id="tv")),
        make_raw_event(None, None, user=None, kind=None, text=None),
        make_raw_event(" ", user="", kind="  "),
        make_raw_event("ab", user="c"),
        make_raw_event("a", user="bc"),
        *_make_session_events(
            "gaps",
            (VIEW, "10 10:00:00"),
            (VIEW, "10 10:30:00"),
            (PURCHASE, "10 11:00:00.001"),
        ),
        *_make_session_events(
            "taps",
            *[
                (VIEW, f"10 10:00:{second}")
                for second in ("00", "02", "04", "06.001", "06.001")
            ],
        ),
        *_make_session_events(
            "tied",
            (PURCHASE, "10 10:00:00"),
            (CART_ADD, "10 10:00:00"),
            (VIEW, "10 10:00:00"),
            item="twice",
        ),
        *_make_session_events(
            "patient",
            (CART_ADD, "08 10:00:00"),
            (CART_ADD, "08 09:59:59"),
            (PURCHASE, "09 10:00:00"),
        ),
        *_make_session_events(
            "inner",
            (CART_ADD, "01"),
            (VIEW, "02"),
            (CART_ADD, "03"),
            (PURCHASE, "04"),
            (CART_ADD, "05"),
        ),
        *_make_session_events(
            "outer", (CART_ADD, "01"), (VIEW, "02"), (PURCHASE, "04"), (CART_ADD, "05")
        ),
        *_make_session_events(
            "held-out-5", (PURCHASE, "09"), (PURCHASE, "10 12:00:00"), item="new"
        ),
        *_make_session_events("blank", (PURCHASE, "10"), item="void"),
    ],
    "products": [
        make_product("tv", "1000.00", ELECTRONICS),
        make_product("twice", "5.00"),
        make_product("twice", "5.00"),
        make_product("twice", "-1.00", None),
        make_product("void", None, None, None),
        make_product("", "0.00"),
        make_product(None, "1.00"),
        make_product(None, "1.00"),
        make_product("swapped", "1.00", "A"),
        make_product("swapped", "2.00", "B"),
    ],
    "product_updates": [
        update(1, 1, "2025-01-10 12:00:00", make_product("tv", "900.00", ELECTRONICS)),
        update(2, 1, "2025-01-10 12:00:00", make_product("tv", None, None)),
        update(3, 4, "2025-01-05 00:00:00", make_product("tv", "800.00")),
        update(4, 3, None, make_product("twice", "6.00")),
        update(5, 2, "2025-01-10 00:00:00", make_product("new", "1.00"), "Acme"),
        update(6, 2, None, make_product(None, "1.00")),
        update(7, 4, None, make_product(None, "1.00")),
    ],
    "event_csv_lines": [
        *number_lines("only blanks.csv", ["", "  "]),
        *number_lines("only+header 100%.csv", [EVENT_CSV.header]),
        *number_lines(
            "ção [1].csv",
            [
                "",
                " \t",
                "a;short;header",
                EVENT_CSV.header,
                f"#1; ana ;{VIEW};2025-01-10;{payload(product_id='tv', device='')}",
                f"2;ana;{VIEW};2025-01-10;{payload(product_id='tv', os='a;b')}",
                f'"3";"";"x;y";;{payload(product_id="tv")};extra',
                ";;;;",
                "4",
                "4",
            ],
        ),
    ],
    "product_csv_lines": number_lines(
        "odd.csv",
        [
            "",
            CATALOG_CSV.header,
            f"tv,Televisão,{ELECTRONICS},1.005",
            'comma,"a, b",,"1,5"',
            'inches,"40"" wide",Casa,-2.50',
            'quoted,"40"" wide",Casa,"2.50"',
            "words,x,Casa,R$ 2",
            "huge,x,Casa,99999999999999999",
            "  ,x,Casa,1",
            "short",
            "long,x,Casa,1,2",
            "swapped,x,A,2.00",
            "swapped,x,B,1.00",
        ],
    ),
    "event_json_lines": number_lines(
        "odd.json",
        [
            " ",
            "{}",
            "{}",
            "null",
            '[{"event_id": "in an array"}]',
            '{"event_id": "one"} {"event_id": "two"}',
            '{"event_id": "cut", "payload": {"age": 3}',
            '{"event_id": 5, "event_time": "soon", "payload": {"age": "3", "nps_score": 4}, "user_id": "ana"}',
            '{"event_id": "text", "payload": "{\\"age\\": 3}", "user_id": "ana"}',
            '{"event_id": "list", "payload": [{"age": 3}], "Event_Type": "x", "event_time": "2025-01-10"}',
        ],
    ),
    "event_log_lines": number_lines(
        "odd.log",
        [
            "",
            "- - - - -",
            "2025-01-10 a ana tv +7",
            "2025-01-10T23:30:00-03:00 a ana tv 3000000000",
            "yesterday a ana tv 1.5",
            "2025-01-10 a ana tv 7\t",
            "2025-01-10 a ana tv 7 ",
            "2025-01-10 a  tv 7",
        ],
    ),
    "daily_forecasts": [(None,) * 12] * 2,
}


def write_data_dir(
    data_dir: str, rows_by_table: dict[str, list[tuple]], added_to: str | None = None
) -> None:
    """Write each input table to `data_dir` as Parquet, prepending the rows from the `added_to` directory if given."""
    for name, schema in INPUT_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        table = pyarrow.Table.from_pylist(records, to_arrow_schema(schema))
        if added_to:
            table = pyarrow.concat_tables(
                [pyarrow.parquet.read_table(input_path(added_to, name)), table]
            )
        pyarrow.parquet.write_table(table, input_path(data_dir, name))
