"""Folders of exported tables that are made up for the tests.

Values come from small pools full of nulls, ties, extremes and deliberately corrupted text, so that a
few hundred rows hit cases that realistic data rarely does.
"""

import json
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from erario.schema import AMOUNT_TYPE, DATE, EXPENSES, TIMESTAMP, INTEGER, TEXT
from erario.sources.exports import TABLES

ARROW_TYPES = {
    TEXT: pa.string(),
    INTEGER: pa.int64(),
    DATE: pa.date32(),
    TIMESTAMP: pa.timestamp("us", "UTC"),
    AMOUNT_TYPE: pa.decimal128(18, 2),
}

LONG_NAME = "comércio " * 30
NAMES = [
    *(
        None,
        "",
        " \t",
        "a",
        "b",
        "ab",
        "ba",
        "aab",
        "aaab",
        "Posto Sol",
        "posto  sol\n",
        "Posto Sul",
        "Posto Só",
    ),
    *(
        "Posto Só",
        'O "Bar"',
        "😀 bar",
        "😁 bar",
        "￮ bar",
        LONG_NAME,
        LONG_NAME + "x",
        "x" + LONG_NAME,
    ),
]
TAX_IDS = [
    None,
    "",
    "-",
    "11222333000181",
    "11.222.333/0001-81",
    "11222333000182",
    "52998224725",
    "00000000000",
    "7",
]
CATEGORIES = [None, "", "TÁXI", "táxi", "HOTEL"]
AMOUNTS = [
    None,
    "0.00",
    "0.01",
    "10.00",
    "10.00",
    "10.01",
    "250.50",
    "-10.00",
    "-0.01",
    "-250.50",
    "90000.00",
]
MONTHS = [(2024, 11), (2024, 12), (2025, 1), (2025, 4), (2026, 1), (2026, 3), (2027, 2)]
LOAD_DATES = [date(2024, 12, 1), date(2025, 1, 15), date(2026, 3, 31), date(2026, 4, 1)]
MALFORMED_RECORDS = [
    "",
    " ",
    "null",
    "[]",
    '[{"id": 1}]',
    "7",
    '{"id": 1, "ano": 20',
    '{"id": 1} x',
    "{'id': 1}",
    "{}{}",
]


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all exported tables as Parquet. Omitted tables are empty and omitted columns are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in TABLES.items():
        schema = pa.schema(
            [(column, ARROW_TYPES[dtype]) for column, dtype in columns.items()]
        )
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(name, ())), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def build_response_body(*records) -> str:
    """Build the JSON body of an API response containing the given records."""
    return json.dumps({"dados": records, "links": []}, ensure_ascii=False)


def build_request_log(attempts: Sequence[Mapping]) -> list[dict]:
    """Build request log rows in the given order, defaulting to HTTP 200 for page 1 of March 2026."""
    start = datetime(2026, 5, 1, 23, 30, tzinfo=timezone.utc)
    defaults = {"ano": 2026, "mes": 3, "pagina": 1, "status_http": 200}
    return [
        {
            **defaults,
            "id_resposta": index,
            "recebido_em": start + timedelta(seconds=20 * index),
            **attempt,
        }
        for index, attempt in enumerate(attempts)
    ]


def write_request_logs(
    output_dir: Path, members: Sequence[Mapping], expenses: Sequence[Mapping] = ()
) -> str:
    """Write the member and expense logs built by :func:`build_request_log`, leaving the other tables empty."""
    return write_tables(
        output_dir,
        {
            "api_deputados": build_request_log(members),
            "api_despesas": build_request_log(expenses),
        },
    )


def build_raw_expense(
    document: int | None = 1,
    net: object = 10.0,
    month: tuple[int, int] = (2026, 3),
    **fields,
) -> dict:
    """Build a raw expense record that passes every quality check unless ``fields`` sets invalid values."""
    amounts = {"valorDocumento": net, "valorLiquido": net, "valorGlosa": 0.0}
    return {
        "ano": month[0],
        "mes": month[1],
        "tipoDespesa": "TÁXI",
        "codDocumento": document,
        **amounts,
        **fields,
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every exported table."""
    rng = random.Random(seed)
    return {
        "deputados": _generate_members(rng),
        "despesas": _generate_expenses(rng),
        "bronze_deputados": _generate_bronze_members(rng),
        "bronze_despesas": _generate_bronze_expenses(rng),
        "bronze_cargas": _build_snapshot_listing(),
        "bronze_arquivos": _generate_archive_files(rng),
        "api_deputados": _build_member_request_log(),
        "api_despesas": _generate_expense_request_log(rng),
        "lago_arquivos": _generate_lake_files(rng),
    }


def _generate_members(rng: random.Random) -> list[dict]:
    rows = [
        {
            "id_deputado": member_id,
            "nome_deputado": rng.choice([None, "", "Ana", "Ana", "Bia"]),
            "sigla_partido": rng.choice([None, "", "PA", "pa"]),
            "sigla_uf": rng.choice([None, "XA", "XA", "XB"]),
            "data_carga": datetime(2026, 3, 20, tzinfo=timezone.utc),
        }
        for member_id in [None, 0, 1, 2, 3, 4, 5, 6, 99]
    ]
    return rows + rows[:3]


def _generate_expenses(rng: random.Random) -> list[dict]:
    def sample_amount() -> Decimal | None:
        text = rng.choice(AMOUNTS) if rng.random() < 0.99 else "9999999999999999.99"
        return text and Decimal(text)

    rows = []
    for _ in range(700):
        year, month = rng.choice(MONTHS)
        chain_index = rng.randrange(30)
        # Half of the rows form a chain in which each tax ID shares a supplier name with the next.
        chained_supplier = (
            f"{chain_index:03d}",
            f"rede {chain_index + rng.randrange(2)}",
        )
        tax_id, name = rng.choice(
            [chained_supplier, (rng.choice(TAX_IDS), rng.choice(NAMES))]
        )
        row = {
            "id_deputado": rng.choice([None, -(2**63), 0, 1, 1, 1, 2, 3, 4, 5, 6, 7]),
            "ano": rng.choice([year] * 8 + [None, 0, 10_000, 2**40]),
            "mes": rng.choice([month] * 8 + [None, 0, 13]),
            "tipo_despesa": rng.choice(CATEGORIES),
            "cod_documento": rng.choice([None, 0, 1]),
            "tipo_documento": rng.choice([None, "Recibo"]),
            "data_documento": rng.choice(
                [
                    None,
                    *(LOAD_DATES[1] + timedelta(days) for days in (-91, -90, -1, 0, 1)),
                ]
            ),
            "num_documento": rng.choice([None, "", "S/N", "S/N"]),
            "valor_documento": sample_amount(),
            "valor_liquido": sample_amount(),
            "valor_glosa": sample_amount(),
            "nome_fornecedor": name,
            "cnpj_cpf_fornecedor": tax_id,
            "cod_lote": rng.choice([None, 0]),
            "parcela": rng.choice([None, None, None, 0, 1, 3]),
            "ano_referencia": year,
            "mes_referencia": month,
            "data_carga": datetime(
                2026, 3, 31, 23, rng.randrange(60), tzinfo=timezone.utc
            ),
        }
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_bronze_members(rng: random.Random) -> list[dict]:
    rows = []
    for position in range(-40, 40):
        load_date = rng.choice(LOAD_DATES)
        record = {
            "id": rng.choice([0, 1, "1", " 2 ", "3.0", 3, "4e0", 5, 7, 7.0]),
            "nome": rng.choice(["Ana", "Ana", "Ana", "", 5]),
            "siglaPartido": rng.choice([None, "PA", "PA", "PB"]),
            rng.choice(["email", "Email", "gabinete"]): rng.choice(
                [None, True, {"id": 9}, [1, "é"]]
            ),
        }
        invalid_records = [
            *MALFORMED_RECORDS,
            json.dumps({**record, "id": "1.5"}),
            json.dumps({**record, "id": None}),
        ]
        # Keep invalid records out of the latest snapshot so that it passes the quality checks.
        text = (
            rng.choice(invalid_records)
            if load_date != LOAD_DATES[-1] and rng.random() < 0.3
            else json.dumps(record)
        )
        rows.append({"posicao": position, "dt_carga": load_date, "registro": text})
    return rows


def _generate_raw_expense(
    rng: random.Random, month: tuple[int, int], dirty: bool
) -> dict:
    record = build_raw_expense(
        rng.choice([None, 1, "1", " 01 ", "2.0", 2, "x"]),
        rng.choice([10, 10.0, "10.004", "10.005", "-3.105", "1e2", 12345678.91]),
        month,
        idDeputado=rng.choice([1, 2]),
        nomeFornecedor=rng.choice(NAMES[9:12]),
        dataDocumento=rng.choice(
            ["2026-03-05", "2026-03-05T23:59:59-03:00", "2026-03-05 x"]
        ),
    )
    invalid_values = [
        None,
        "",
        "n/d",
        "1,5",
        "NaN",
        "1e30",
        13,
        1.5,
        True,
        [1],
        {"ano": 1},
        "2026-02-30",
        "2026-03-05x",
    ]
    while dirty and rng.random() < 0.6:
        record[rng.choice([*(field.source for field in EXPENSES.fields), "Ano"])] = (
            rng.choice(invalid_values)
        )
    return record


def _generate_bronze_expenses(rng: random.Random) -> list[dict]:
    rows = []
    for position in rng.sample(range(-1000, 1000), 400):
        month = rng.choice([*MONTHS[2:6], (2026, 5)])
        load_date = rng.choice(LOAD_DATES[1:])
        dirty = month != (2026, 3)
        text = json.dumps(
            _generate_raw_expense(rng, month, dirty), indent=rng.choice([None, 1])
        )
        text = rng.choice(MALFORMED_RECORDS) if dirty and rng.random() < 0.1 else text
        if (month, load_date) != ((2026, 1), LOAD_DATES[-1]):
            metadata = {
                "posicao": position,
                "ano_referencia": month[0],
                "mes_referencia": month[1],
                "dt_carga": load_date,
            }
            rows.append({**metadata, "registro": text})
    return rows


def _build_snapshot_listing() -> list[dict]:
    """Build a listing with empty snapshots, null months and an unknown entity, omitting some non-empty snapshots."""
    snapshots = [("deputados", None, None, load_date) for load_date in LOAD_DATES[1:]]
    snapshots += [
        ("despesas", *month, load_date)
        for month in [(2026, 1), (2026, 3), (2026, 5)]
        for load_date in LOAD_DATES
    ]
    snapshots += [
        ("despesas", *month, LOAD_DATES[2])
        for month in [(2025, 4), (2027, 6), (2026, None), (None, 3)]
    ]
    snapshots += [
        ("../votos", *month, LOAD_DATES[-1]) for month in [(None, None), (2026, 3)]
    ]
    columns = ("entidade", "ano_referencia", "mes_referencia", "dt_carga")
    return [
        {"caminho": str(index), **dict(zip(columns, snapshot))}
        for index, snapshot in enumerate(snapshots)
    ]


def _generate_archive_files(rng: random.Random) -> list[dict]:
    def generate_json_array() -> str:
        records = [_generate_raw_expense(rng, (2023, 11), dirty=True) for _ in range(8)]
        return json.dumps(
            [*records, None, 5, '{"ano": 1}'], indent=2, ensure_ascii=False
        )

    files = {
        "ano=2023/mes=09/dt_carga=2023-10-01/despesas-1.json": generate_json_array(),
        "ano=2023/mes=09/dt_carga=2023-10-02/despesas-1.json": "[]",
        "ano=2023/mes=10/dt_carga=2023-11-01/despesas-1.json": generate_json_array(),
        "ano=2023/mes=10/dt_carga=2023-11-02/despesas-1.json": "",
        "ano=2023/mes=11/dt_carga=2023-12-01/despesas-1.json": generate_json_array()[
            :-9
        ],
        "ano=2023/mes=11/dt_carga=2023-12-02/despesas-10.json": generate_json_array(),
        "ano=2023/mes=11/dt_carga=2023-12-02/despesas-9.json": generate_json_array(),
        "ano=2023/mes=11/dt_carga=2023-12-02/cópia 1+1 100%.json": generate_json_array(),
        "ano=2023/mes=12/dt_carga=2024-01-01/despesas-1.json": generate_json_array(),
        "ano=2023/mes=12/dt_carga=2024-01-01/despesas-2.json": generate_json_array()
        + "[]",
        "ano=2023/mes=11/dt_carga=2023-12-02/_despesas-2.json": '[{"codDocumento": 987654}]',
        "ano=2023/mes=08/dt_carga=2023-09-01/despesas-1.json": '[{"codDocumento": 1}]',
        "ano=2023/mes=08/dt_carga=2023-09-01/.despesas-2.json": '[{"codDocumento": 2',
        "soltos/objeto.json": '{"ano": 2023}',
        "soltos/lista.json": generate_json_array(),
    }
    return [
        {"caminho": f"bronze/despesas/{path}", "conteudo": content}
        for path, content in files.items()
    ]


def _generate_lake_files(rng: random.Random) -> list[dict]:
    """Generate files for a valid, a check-failing, an empty and a malformed month, plus files outside any snapshot."""

    def generate_json_array(month: int, dirty: bool = False) -> str:
        return json.dumps(
            [_generate_raw_expense(rng, (2023, month), dirty) for _ in range(20)]
        )

    files = {
        "bronze/deputados/dt_carga=2024-01-01/a.json": '[{"id": 1',
        "bronze/deputados/dt_carga=2024-02-01/a.json": '[{"id": "1", "nome": "later"}, {"id": 2, "nome": "Bia"}]',
        "bronze/deputados/dt_carga=2024-02-01/_a.json": '[{"id": 1, "nome": "Ana"}, {"id": 1, "nome": "second"}]',
        "bronze/deputados/dt_carga=2024-02-01/_SUCCESS": "",
        "bronze/deputados/dt_carga=2024-02-01/old/a.json": "cut on purpose",
        "bronze/deputados/dt_carga=2024-03-01/a.json.tmp": "[",
        "bronze/despesas/ano=2023/mes=06/dt_carga=2023-07-01/a.json": "",
        "bronze/despesas/ano=2023/mes=06/dt_carga=2023-07-02/a-10.json": generate_json_array(
            6
        ),
        "bronze/despesas/ano=2023/mes=06/dt_carga=2023-07-02/a-9.json": generate_json_array(
            6
        ),
        "bronze/despesas/ano=2023/mes=06/dt_carga=2023-07-02/.a.json": generate_json_array(
            6
        ),
        "bronze/despesas/ano=2023/mes=07/dt_carga=2023-08-01/a.json": generate_json_array(
            7, dirty=True
        ),
        "bronze/despesas/ano=2023/mes=08/dt_carga=2023-09-01/despesas-1.json": "[]",
        "bronze/despesas/ano=2023/mes=09/dt_carga=2023-10-01/a.json": generate_json_array(
            9
        ),
        "bronze/despesas/ano=2023/mes=09/dt_carga=2023-10-01/_b.json": "{}",
        "silver/notas/.leia-me": "\ufeffnota\r\n",
        "fora/nota.txt": "outside both layers",
    }
    return [{"caminho": path, "conteudo": content} for path, content in files.items()]


def _build_member_request_log() -> list[dict]:
    members = [
        {"id": member_id, "nome": f"Nº {member_id}"}
        for member_id in [3, "1", " 2 ", 1, *range(4, 30)]
    ]
    return build_request_log(
        [
            {"pagina": 2, "corpo": build_response_body(*members[3:])},
            {"pagina": 1, "status_http": 503, "corpo": build_response_body({"id": 98})},
            {"pagina": 1, "corpo": build_response_body(*members[:3])},
            {"pagina": 1, "corpo": build_response_body({"id": 97})},
            {"pagina": 4, "corpo": build_response_body({"nome": "never reached"})},
        ]
    )


def _generate_expense_request_log(rng: random.Random) -> list[dict]:
    def generate_response(month: int) -> dict:
        records = [
            _generate_raw_expense(rng, (2026, month), dirty=month == 2)
            for _ in range(rng.randint(1, 3))
        ]
        records[0] = {"trecho": {"idDeputado": 0}, **records[0]}
        records += [{}, None, "x"] if month == 2 else []
        last_page_bodies = [
            '{"dados": []}',
            '{"dados": null}',
            '{"dados": "[1]"}',
            '{"dados": {"a": [1]}}',
            "{}",
        ]
        successes = [{"corpo": build_response_body(*records)}] * 3 + [
            {"status_http": 399, "corpo": rng.choice(last_page_bodies)}
        ]
        failures = [
            {"status_http": None},
            {"status_http": 400, "corpo": build_response_body(*records)},
        ]
        return rng.choice(
            [
                *successes,
                *failures,
                {"corpo": rng.choice(MALFORMED_RECORDS)},
                {"corpo": None},
            ]
        )

    attempts = [
        {
            "endpoint": f"/deputados/{member_id}/despesas",
            "mes": month,
            "pagina": page,
            **generate_response(month),
        }
        for member_id in [*range(1, 33), "01"]
        for month in (2, 3, 4)
        for page in (0, 1, 2, 3, 2**40)
        for _ in range(rng.choice([0, 1, 3, 4, 7]))
    ]
    rng.shuffle(attempts)
    return build_request_log(attempts)
