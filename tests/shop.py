"""Builders for a retail dataset small enough to verify by hand. All names, tax ids and addresses are synthetic."""

from __future__ import annotations

from pathlib import Path

from tests.support import write_tables

FIRST_LOAD_TIME = "2024-06-01 01:00"


def customer(code, name, at=FIRST_LOAD_TIME, **others):
    attributes = {
        "cpf": f"{code:011d}",
        "email": f"c{code}@loja.example",
        "dt_nascimento": "1985-03-09",
        **others,
    }
    return {"cod_cliente": code, "nome": name, "dt_carga": at, **attributes}


def product(code, description, price, at=FIRST_LOAD_TIME, category="CASA"):
    return {
        "cod_produto": code,
        "descricao": description,
        "categoria": category,
        "preco": price,
        "dt_carga": at,
    }


def seller(code, region, at=FIRST_LOAD_TIME):
    return {
        "cod_vendedor": code,
        "nome": f"Loja {code}",
        "regiao": region,
        "dt_admissao": "2020-02-03",
        "dt_carga": at,
    }


def sale(
    code,
    keys=(1, 1, 1),
    day="2024-06-01",
    quantity=1,
    price="10.00",
    at=FIRST_LOAD_TIME,
):
    business_keys = dict(zip(("cod_cliente", "cod_produto", "cod_vendedor"), keys))
    return {
        "cod_venda": code,
        **business_keys,
        "dt_venda": day,
        "qtde": quantity,
        "valor_unitario": price,
        "dt_carga": at,
    }


def write_initial_extracts(source_dir: Path) -> str:
    """Write the initial staging extracts, with four sales across an autumn Friday and a winter Saturday."""
    return write_tables(
        source_dir,
        stg_cliente=[customer(1, "Iara"), customer(2, "Téo"), customer(3, "Nina")],
        stg_produto=[
            product(1, "Sofá", "2500.00"),
            product(2, "Vaso", "50.00"),
            product(3, "Tapete", "150.00"),
        ],
        stg_vendedor=[seller(1, "SUL"), seller(2, "SUDESTE"), seller(3, "NORDESTE")],
        stg_fornecedor=[
            {
                "cod_fornecedor": 1,
                "nome_fornecedor": "Fábrica",
                "uf": "PR",
                "dt_carga": FIRST_LOAD_TIME,
            }
        ],
        stg_vendas=[
            sale(1, (1, 1, 1), "2024-05-31", 1, "2500.00"),
            sale(2, (2, 2, 2), "2024-05-31", 2, "50.00"),
            sale(3, (3, 3, 3), "2024-06-01", 1, "150.00"),
            sale(4, (1, 2, 1), "2024-06-01", 1, "50.00"),
        ],
    )


def fact(day, total, keys=(1, 1, 1), quantity=1, price=None, **others):
    """Build a sales fact row; ``keys`` holds the customer, product and seller surrogate keys."""
    measures = {
        "qtde": quantity,
        "valor_unitario": total if price is None else price,
        "vl_total": total,
    }
    return {
        "data_sk": day,
        **dict(zip(("cliente_sk", "produto_sk", "vendedor_sk"), keys)),
        **measures,
        **others,
    }


def assign_fact_ids(facts):
    """Fill in missing fact ids and source sale codes with the 1-based row number."""
    return [
        {"fato_id": row_number, "cod_venda_origem": row_number, **row}
        for row_number, row in enumerate(facts, 1)
    ]


def version(dimension, sk, code, start="2020-01-01", end=None, **others):
    scd2_fields = {
        "dt_inicio": start,
        "dt_fim": end,
        "ativo": end is None,
        "hash_attr": b"\1",
    }
    return {dimension.sk: sk, dimension.key: code, **scd2_fields, **others}
