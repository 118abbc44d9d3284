"""Small input tables in which nearly every row covers an edge case.

All names, counts, measurements and malformed strings are synthetic test data.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from molinete.schemas import (
    INPUT_TABLES,
    MEASURES,
    METRICS,
    PLACE_SEARCHES,
    RIDERSHIP_RAW,
)
from molinete.sources.tables import get_table_path
from molinete.sources.weather_service import DEFAULT_TIME_ZONE

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)
DAYS = [date(2024, 1, 1) + timedelta(days) for days in range(-1, 75)]
PLACES = [
    ("RÍO ALTO", "CAÑADA VERDE"),
    ("Río Alto", "\tCañada Verde\N{NO-BREAK SPACE}"),
    ("RIO ALTO", "CAN\N{COMBINING TILDE}ADA VERDE"),
    ("RÍO ALTO", "CAÑADA VERDES"),
    ("RÍO ALTO", "SÃO BENTO"),
    ("RÍO ALTO", "SAO BENTO"),
    ("RÍO ALTO", "PUERTO GEMELO"),
    ("RÍO ALTO", "SIN CENTRO"),
    ("RÍO ALTO", "S/D"),
    ("RÍO ALTO", None),
    ("RÍO ALTO", " "),
    ("LLANURA", "ＶＩＬＬＡ ＳＯＬ"),
    ("LLANURA", "VILLA LUNA"),
    ("LLANURA", "CAÑADA VERDE"),
    ("LLANURA", ""),
    ("ISLAS", "S/D"),
    (None, "VILLA SOL"),
    (None, None),
]
ROUTES = [
    ('EXPRESO "SUR", S.A.', "007"),
    (" COOP. NORTE\\SUR ", "A"),
    ("UNIÓN:\nUNO,\r\nDOS", "A"),
    ("NA", "NULL"),
    ("", "#1"),
    (None, "7"),
    ("MICROS", None),
]
# id, province, municipality, lat, lon
GAZETTEER_RECORDS = [
    ("010", "Río Alto", "Cañada Verde", -30.5, -60.25),
    ("011", "Río Alto", "São Bento", -30.7, -60.5),
    ("013", "Río Alto", "Puerto Gemelo", -31.0, -60.0),
    ("012", "Río Alto", "Puerto Gemelo", -30.9, -61.0),
    (None, "Río Alto", "PUERTO GEMELO", -31.0, -60.5),
    ("014", "Río Alto", "Sin Centro", -30.0, None),
    ("015", "Río Alto", None, -29.0, -59.0),
    ("020", "Llanura", "Villa Sol", -35.0, -62.0),
    ("021", "Llanura", "Villa Luna", -45.0, -70.0),
    ("022", "Llanura", "Cañada Verde", -35.5, -62.5),
    ("030", None, "Villa Sol", -40.0, -65.0),
    ("040", "Islas", "Faro", None, None),
]
HEADER = ",".join(name.upper() for name in RIDERSHIP_RAW.names)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to the folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, get_table_path(str(folder), name))
    return str(folder)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    ridership_rows = _make_ridership(rng)
    capitals = [
        ("Río Alto", "CANADA VERDE"),
        ("llanura", "Villa Sol"),
        ("Islas", "Faro"),
    ]
    searches = [(n, NOON, *place) for n, place in enumerate(PLACES)]
    return {
        "ridership_raw": ridership_rows,
        "ridership_updates": _make_updates(rng, ridership_rows),
        "ridership_files": _make_deliveries(),
        "gazetteer_pages": _make_pages(),
        "weather_responses": _make_responses(rng),
        "weather_stored": _make_stored_weather(rng),
        "weather_lookups": _make_lookups(rng),
        "place_searches": [
            dict(zip(PLACE_SEARCHES.names, search)) for search in searches
        ],
        "holiday_responses": _holidays(),
        "capitals": [
            {"provincia": province, "municipio": name} for province, name in capitals
        ],
        "fallback_names": [
            {"municipio": name} for name in ("S/D", "s/d", "Villa Luna")
        ],
    }


def make_ridership_row(
    day, place, trips, route=("MICROS", "1"), preliminary="NO", mode="OMNIBUS"
) -> dict:
    """Build one row matching the raw ridership schema."""
    values = [day and str(day), *route, "NO", mode, "LOCAL", *place, trips, preliminary]
    return dict(zip(RIDERSHIP_RAW.names, values))


def make_page_body(records, total, **extra) -> str:
    """Build the JSON body of a gazetteer page, omitting null fields from its records."""
    fields = ["id", "provincia_nombre", "nombre", "centroide_lat", "centroide_lon"]
    municipalities = [
        {k: v for k, v in zip(fields, record) if v is not None} for record in records
    ]
    return json.dumps({"total": total, "municipios": municipalities, **extra})


def _make_date_text(rng: random.Random, day: date) -> str | None:
    variants = [
        f"{day.year}-{day.month}-{day.day}",
        f"{day}T03:00:00",
        f"{day} 23:59:59-03:00",
    ]
    invalid = [f"{day:%d/%m/%Y}", "2024-02-30", "2024", f" {day}", "", None]
    return rng.choice([str(day)] * 60 + variants * 3 + invalid)


def _make_ridership(rng: random.Random) -> list[dict]:
    series = [(place, rng.choice(ROUTES)) for place in PLACES]
    series += [(PLACES[0], route) for route in ROUTES]
    rows = [
        make_ridership_row(
            _make_date_text(rng, day),
            place,
            rng.choice([100, 100, 100, 110, 120, 150, 40, 1000, 0, -30, None]),
            route,
            rng.choice(["NO", "NO", "SI", "si", None]),
            rng.choice(["OMNIBUS"] * 8 + ["TREN", None]),
        )
        for place, route in series
        for day in DAYS
        if rng.random() < 0.85 and not (route == ROUTES[0] and day.day in range(20, 24))
    ]
    rows += [
        make_ridership_row(DAYS[9], ("ISLAS", name), 5, ("EMPATE", name))
        for name in ("UNO", "DOS")
    ]
    rows += [make_ridership_row(day, ("ISLAS", "NEGATIVO"), -5) for day in DAYS]
    rows += [make_ridership_row(DAYS[15], PLACES[0], 7)] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _make_updates(rng: random.Random, ridership_rows: list[dict]) -> list[dict]:
    base_rows = rng.sample(ridership_rows, 60) + [
        make_ridership_row("2024-8-1", place, 1) for place in PLACES
    ]
    ids = iter(rng.sample(range(1000), 1000))
    rows = [
        {
            **base_row,
            "update_id": next(ids),
            "received_at": NOON + timedelta(rng.choice([0, 0, 30, 200])),
            "cantidad": rng.choice([None, 0, 55, 66]),
        }
        for base_row in [*base_rows, make_ridership_row("sin fecha", PLACES[0], 1)]
        for _ in range(rng.randint(1, 3))
    ]
    rows += rng.sample(rows, 30)
    rng.shuffle(rows)
    return rows


def _make_deliveries() -> list[dict]:
    row_template = '2024-01-05,"EXPRESO ""SUR"", S.A.",007,NO,TREN,LOCAL, Río Alto ,CAÑADA VERDE,{},NO'
    counts = ["12", "-3", "+4", " 5", "1.5", "9223372036854775808", "NA", '"7"']
    full_csv = (
        "\n".join(
            [HEADER, *map(row_template.format, counts), row_template.format(12), HEADER]
        )
        + "\n"
    )
    csv_texts = [
        full_csv,
        '\N{BYTE ORDER MARK}\r\n\r\nCANTIDAD,"TARIFA, $",DIA_TRANSPORTE,PROVINCIA,linea\r\n'
        '3,1e3,2024-2-1,N/A,x\r\n\r\n4,-2.5,2024-02-29,"",y\r\n5,"NaN",2024-3-1,LLANURA,z',
        'DIA_TRANSPORTE,CANTIDAD\n2024-01-01\n2024-01-01,1,2\n"2024-01-01,3\n2024-01-01,"4"x\n'
        '2024-01-01,5"\n \n,\n2024-02-30,6\n2024-01-02T10:00,7\n',
        HEADER.replace("AMBA,", "") + ",X,X",
        full_csv,
        full_csv,
        "",
        "",
        "\n\n",
        None,
        None,
    ]
    return [
        {
            "file_id": 50 - index,
            "file_name": "report.csv",
            "received_at": NOON,
            "csv_text": text,
        }
        for index, text in enumerate(csv_texts)
    ]


def _make_pages() -> list[dict]:
    attempts = [
        (1, 0, 200, make_page_body(GAZETTEER_RECORDS[:2], 7)),
        (1, 0, 200, make_page_body(GAZETTEER_RECORDS[:3], 7, unknown="field")),
        (1, 0, 500, '{"error": true}'),
        (1, 2, 200, make_page_body(GAZETTEER_RECORDS[2:5], 7)),
        (1, 3, 200, make_page_body(GAZETTEER_RECORDS[3:5], 99)),
        (1, 5, 200, make_page_body(GAZETTEER_RECORDS[5:8], 99)),
        (1, 8, 200, make_page_body(GAZETTEER_RECORDS[8:9], 99)),
        (2, 0, 200, make_page_body(GAZETTEER_RECORDS[8:], 9)),
        (2, 4, 200, '{"total": 9}'),
        (3, 0, 200, make_page_body(GAZETTEER_RECORDS[:1], 5)),
        (3, 1, 200, make_page_body([("099", "Islas", "Cortada", -1.0, -1.0)], 5)[:-2]),
        (
            3,
            1,
            200,
            make_page_body([("098", "Islas", "Con Cola", -1.0, -1.0)], 5) + " and more",
        ),
        (4, 0, 200, make_page_body(GAZETTEER_RECORDS[:1], None)),
        (5, 0, None, None),
        (6, 3, 200, make_page_body(GAZETTEER_RECORDS[:1], 4)),
        (7, 0, 200, make_page_body(GAZETTEER_RECORDS[:2], 0)),
    ]
    columns = ["listing_id", "inicio", "http_status", "body"]
    return [
        {"page_id": page_id, "fetched_at": NOON, **dict(zip(columns, attempt))}
        for page_id, attempt in enumerate(attempts)
    ]


def _make_weather_body(rng: random.Random, days: list[date], metrics: list[str]) -> str:
    times = (
        [_make_date_text(rng, day) for day in days] if len(days) > 1 else [str(days[0])]
    )
    times += times[3:5]
    daily = {"time": times}
    for metric in metrics:
        daily[metric] = [rng.choice([0, 12.5, 31.5, 18.25, 7.75, None]) for _ in times]
    corrupt_metric = rng.choice(metrics)
    overrides = [
        {},
        {corrupt_metric: daily[corrupt_metric][:-9]},
        {corrupt_metric: None},
        {"time": []},
    ]
    return json.dumps(
        {"latitude": 0.0, "daily": daily | rng.choices(overrides, [9, 3, 1, 1])[0]}
    )


def _make_responses(rng: random.Random) -> list[dict]:
    periods = [(DAYS[1], date(2024, 12, 31)), (date(2024, 2, 1), date(2024, 2, 29))]
    periods += [(day, day) for day in (DAYS[1], DAYS[15], DAYS[40])]
    minute_offsets = [-24 * 60 - 1, -24 * 60, -13 * 60, 0, 10, 11, 6 * 60]
    rows, ids = [], count()
    for *_, lat, lon in (
        record for record in GAZETTEER_RECORDS if None not in record[3:]
    ):
        for start, end in periods * 3:
            metrics = list(METRICS.values())[: 2 if start == DAYS[40] else 4]
            body = _make_weather_body(
                rng, [day for day in DAYS if start <= day <= end], metrics
            )
            failures = [
                (200, body[:-3]),
                (429, '{"error": true}'),
                (502, "<html>"),
                (None, None),
            ]
            status, body = rng.choice([(200, body)] * 6 + [(200, "{}"), *failures])
            rows.append(
                {
                    "response_id": next(ids),
                    "lat": lat,
                    "lon": lon,
                    "start_date": start,
                    "end_date": end,
                    "tz": rng.choice([DEFAULT_TIME_ZONE] * 5 + ["UTC"]),
                    "metrics": metrics,
                    "fetched_at": NOON + timedelta(minutes=rng.choice(minute_offsets)),
                    "http_status": status,
                    "body": body,
                }
            )
    rng.shuffle(rows)
    return rows


def _make_stored_weather(rng: random.Random) -> list[dict]:
    stations = [
        (PLACES[0], -30.4, -60.2),
        (("Río Alto", "Cañada Verde "), -30.4, -60.2),
        (("llanura", "villa sol"), -35.1, -62.1),
        (("ISLAS", "NEGATIVO"), 95.0, -62.0),
        (("RÍO ALTO", None), float("nan"), None),
    ]
    values = [
        -0.5,
        0.0,
        0.9,
        1.0,
        10.0,
        29.9,
        30.0,
        30.0,
        33.5,
        35.0,
        36.5,
        None,
        float("nan"),
    ]
    return [
        {
            **dict(zip(["provincia", "municipio", "lat", "lon"], [*place, lat, lon])),
            "fecha": _make_date_text(rng, day),
            **{measure: rng.choice(values) for measure in MEASURES if day.day != 5},
        }
        for place, lat, lon in stations
        for day in DAYS + DAYS[10:20]
    ]


def _make_lookups(rng: random.Random) -> list[dict]:
    lookup_keys = [
        (place, day)
        for place in PLACES
        for day in (DAYS[1], DAYS[15], DAYS[40], DAYS[2])
    ]
    return [
        {
            "lookup_id": lookup_id,
            "requested_at": NOON,
            "provincia": place[0],
            "municipio": place[1],
            "fecha": _make_date_text(rng, day),
            "tz": rng.choice([None, None, DEFAULT_TIME_ZONE, "UTC"]),
        }
        for lookup_id, (place, day) in enumerate(lookup_keys * 2)
    ]


def _holidays() -> list[dict]:
    records = [
        {"fecha": "2024-01-01", "tipo": "fijo", "nombre": "Año Nuevo"},
        {"fecha": "2024-01-15", "tipo": "movible", "nombre": 'Día del "Faro", y más'},
        {"fecha": "2024-1-15", "tipo": "fijo", "nombre": "Día Doble"},
        {"fecha": "2024-02-08"},
        {"fecha": "2024-02-09", "tipo": "", "nombre": None},
        {"fecha": "2024-02-12T00:00:00", "tipo": "enlace", "nombre": "Puente"},
        {"fecha": "2024-02-21", "tipo": "fijo", "nombre": "Miércoles"},
        {"fecha": "2024-02-21", "tipo": "fijo", "nombre": "Miércoles"},
        {"fecha": "2024-03-02", "tipo": "fijo", "nombre": "Sábado"},
        {"fecha": "2024-02-30", "tipo": "fijo", "nombre": "Nunca"},
        {"nombre": "100% sin fecha"},
        None,
    ]
    wrong_year_body = json.dumps(
        [{"fecha": "2024-01-10", "tipo": "fijo", "nombre": "Traspapelado"}]
    )
    responses = [
        (2024, 200, json.dumps(records, indent=2, ensure_ascii=False)),
        (2023, 200, wrong_year_body),
        (2022, 200, json.dumps(records, indent=2)[:200]),
        (2021, 500, wrong_year_body),
        (2020, 200, "[]"),
        (2019, 200, '{"error": true}'),
        (2018, None, None),
    ]
    return [
        dict(zip(["anio", "http_status", "body"], response)) for response in responses
    ]
