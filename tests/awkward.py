"""Small randomized tables of edge cases. All names, tax ids, addresses and corrupted text are synthetic.

Values are drawn from short lists, so ties, duplicates and boundary cases are common. Keys are skewed: one hot key of
each kind accounts for a third of the rows.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import write_tables
from tillhouse import model

UNICODE_VARIANTS = ["São", "Sa\N{COMBINING TILDE}o"]
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "a|b",
    "|",
    *UNICODE_VARIANTS,
    'diz "oi", tchau',
    "x\r\ny",
    "🙂",
    "\\",
]
WORDS = "bola azul grande kit leve novo café café MESA mesa 10 x1 aço pro mini".split()
PRICES = [
    None,
    "0.00",
    "-3.50",
    "0.01",
    "0.10",
    "19.99",
    "19.99",
    "20.00",
    "33.33",
    "1234567.89",
]
QUANTITIES = [None, 0, -1, 1, 1, 1, 2, 3, 3, 7, 100_000]
INVALID_DATE_KEYS = [
    None,
    0,
    -2024010,
    240101,
    20230229,
    20241301,
    20240100,
    19991231,
    20510101,
    21000229,
    18991231,
]
BOUNDARY_DATES = ["1999-12-31", "2000-01-01", "2050-12-31", "2051-01-01", "2024-02-29"]
LOAD_TIMESTAMPS = [
    datetime(2024, 6, day, hour) for day in (2, 10, 11, 20, 30) for hour in (2, 23)
]

ATTRIBUTES = {
    "cpf": [
        None,
        "",
        "00000000000",
        "123",
        "١٢٣٤٥٦٧٨٩٠١",
        "123.456.789-01",
        "12345678901 ",
        *[None] * 20,
    ],
    "email": [
        None,
        "",
        "sem cadastro",
        " Ana@x.example",
        "ana@x.example",
        "É@x.example",
        "é@x.example",
        *[None] * 20,
    ],
    "categoria": [None, "", "A", "A", "A", "a", "É"],
    "regiao": [None, "", "SUL", "SUL", "SUL "],
    "preco": PRICES,
    "dt_nascimento": [None, "1900-01-01", "1988-10-16"],
    "dt_admissao": [None, "2018-11-04"],
    "nome": [*TEXTS, "n" * 200 + "  ", "🙂" * 201],
}
INTEGER_TEXTS = [
    None,
    "",
    " ",
    " 7 ",
    "+7",
    "-0",
    "007",
    "7\n",
    "7\t",
    "7.0",
    "7e2",
    "７",
    "2147483648",
    "9" * 19,
]
DUMP_TEXTS = {
    "dt_venda": [
        None,
        "",
        "0000-01-01",
        "0001-01-01",
        "2023-02-29",
        "2024-6-1",
        "2024-06-01\n",
        "20240601",
        *BOUNDARY_DATES,
    ],
    "valor_unitario": [
        None,
        "",
        ".5",
        "5.",
        ".",
        "1,5",
        "1.234",
        "+1.5",
        "-0.01",
        "1e2",
        "NaN",
        "9" * 16,
        "9" * 17,
    ],
}


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def key(self, max_key: int) -> int:
        return 1 if self.random.random() < 1 / 3 else self.random.randint(-1, max_key)

    def mostly(self, default, edge_cases: list):
        return self.pick(edge_cases) if self.random.random() < 0.1 else default

    def day(self, lookback_days: int = 500) -> date:
        return date(2024, 6, 3) - timedelta(days=self.random.randrange(lookback_days))

    def attribute(self, name: str):
        if name == "descricao":
            return self.mostly(
                ", ".join(
                    self.random.sample(
                        WORDS[: self.pick([6, 15])], self.pick([4, 5, 6])
                    )
                ),
                TEXTS,
            )
        return self.pick(ATTRIBUTES.get(name, TEXTS))

    def delivered(self, key: str, rows: list[dict]) -> list[dict]:
        """Add load metadata to rows; rows that share a key and load timestamp become exact duplicates."""
        first_seen = {}
        for row in rows:
            row |= {
                "dt_carga": self.pick(LOAD_TIMESTAMPS),
                "source_file": self.pick([None, "a.csv", "A.csv", "f" * 256]),
            }
        return [first_seen.setdefault((row[key], row["dt_carga"]), row) for row in rows]

    def dimension(self, dimension: model.Dimension) -> dict[str, list[dict]]:
        attribute_sets = [
            {name: self.attribute(name) for name in dimension.extract.attributes}
            for _ in range(40)
        ]

        def make_member(max_key: int) -> dict:
            business_key = self.key(max_key)
            return {
                dimension.key: business_key,
                **attribute_sets[business_key + self.pick([0, 0, 1])],
            }

        versions = []
        for sk in self.random.sample(range(1, 61), 60):
            start = self.day()
            is_active = self.random.random() < 0.7
            end = self.mostly(
                (
                    None
                    if is_active
                    else start + timedelta(days=self.pick([0, 1, 40, 300]))
                ),
                [None, self.day()],
            )
            row = {
                dimension.renamed.get(name, name): value
                for name, value in make_member(20).items()
            }
            versions.append(
                {
                    **row,
                    dimension.sk: sk,
                    "dt_inicio": start,
                    "dt_fim": end,
                    "ativo": is_active,
                    "hash_attr": b"\0\xff",
                }
            )
        return {
            dimension.name: versions,
            dimension.extract.name: self.delivered(
                dimension.key, [make_member(24) for _ in range(70)]
            ),
        }

    def facts(self) -> list[dict]:
        rows = []
        for basket_size in [80, 80, 90, 70] + [
            self.pick([1, 1, 2, 4, 6]) for _ in range(300)
        ]:
            basket = {
                "data_sk": self.mostly(
                    int(f"{self.day(self.pick([40, 500])):%Y%m%d}"),
                    [*INVALID_DATE_KEYS, 20200229],
                ),
                "cliente_sk": self.mostly(self.key(62), [None, 2**40]),
                "vendedor_sk": self.mostly(self.key(62), [None]),
            }
            for _ in range(basket_size):
                quantity = self.pick(QUANTITIES)
                price = self.pick(PRICES)
                total = (
                    None
                    if quantity is None or price is None
                    else quantity * Decimal(price)
                )
                measures = {
                    "qtde": quantity,
                    "valor_unitario": price,
                    "vl_total": self.mostly(total, PRICES),
                }
                ids = {
                    "fato_id": 2**33 + 3 * len(rows),
                    "produto_sk": self.mostly(self.key(62), [None]),
                }
                rows.append(
                    {**basket, **measures, **ids, "cod_venda_origem": self.key(4000)}
                )
        return rows

    def sale(self) -> dict:
        business_keys = {
            dimension.key: self.key(25) for dimension in model.SALE_DIMENSIONS
        }
        measures = {"qtde": self.pick(QUANTITIES), "valor_unitario": self.pick(PRICES)}
        return {
            "cod_venda": self.key(200),
            **business_keys,
            "dt_venda": self.mostly(self.day(70), BOUNDARY_DATES),
            **measures,
        }

    def dump_line(self, line_id: int) -> dict:
        fields = {
            name: self.mostly(str(value), DUMP_TEXTS.get(name, INTEGER_TEXTS))
            for name, value in self.sale().items()
        }
        return {"linha_id": line_id, **fields}

    def run(self, run_index: int) -> dict:
        # 02:00-03:00 on 2024-03-10 is a DST gap in New York.
        base_time = self.pick(
            [
                datetime(2024, 7, 1, 1),
                datetime(2024, 6, 1, 2),
                datetime(2024, 3, 10, 2, 30),
            ]
        )
        start = base_time + timedelta(
            seconds=self.pick([-3600, -60, -0.5, 0, 0, 59, 900])
        )
        return {
            "log_id": 7 * run_index,
            "batch_id": self.mostly(int(f"{start:%Y%m%d%H}"), [None, 0]),
            "package_name": self.pick(
                [None, "carga_diaria", "carga_diaria", "Carga_diaria", ""]
            ),
            "start_time": self.mostly(start, [None]),
            "end_time": self.pick(
                [
                    None,
                    *(
                        start + timedelta(seconds=duration)
                        for duration in (-61, 0, 1, 3600, 3660, 9000)
                    ),
                ]
            ),
            "status": self.pick(
                [None, "SUCCESS", "FAILED", "RUNNING", "RUNNING ", "failed"]
            ),
            "records_processed": self.pick([None, 0, 2**31 - 1]),
            "error_message": self.pick(TEXTS),
        }

    def event(self) -> dict:
        event_time = datetime(2024, 3, 9, 22) + timedelta(
            minutes=15 * self.random.randrange(32)
        )
        event_type = self.pick(
            [None, "view", "view", "click", "click", "purchase", "View"]
        )
        return {
            "event_id": self.random.randrange(6),
            "ts": self.mostly(event_time, [None]),
            "user_id": self.mostly(self.key(30), [None]),
            "event_type": event_type,
        }

    def write(self, output_dir: Path) -> str:
        return write_tables(
            output_dir,
            **{
                name: rows
                for dimension in model.DIMENSIONS
                for name, rows in self.dimension(dimension).items()
            },
            fato_vendas=self.facts(),
            stg_vendas=self.delivered("cod_venda", [self.sale() for _ in range(600)]),
            dump_vendas=self.delivered(
                "linha_id", [self.dump_line(line_id) for line_id in range(900)]
            ),
            etl_log=[self.run(run_index) for run_index in range(200)],
            events=[self.event() for _ in range(600)],
            quarentena_vendas=self.delivered(
                "cod_venda", [self.sale() | {"motivo": "QTDE_NULA"} for _ in range(300)]
            ),
            custo_produto=[
                {"produto_sk": sk, "custo_unitario": self.pick(PRICES)}
                for sk in range(1, 70)
                if sk % 9
            ],
        )
