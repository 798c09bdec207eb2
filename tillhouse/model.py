"""Star schema definitions: tables, columns, keys and constraints.

Table, column and label names are in Portuguese to match business terminology; see the README for a glossary.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

Columns = dict[str, str]
"""Mapping of column names to Spark SQL types, in table order."""

MONEY = "decimal(18,2)"
LINE_TOTAL = "decimal(29,2)"

CALENDAR_START = date(2000, 1, 1)
CALENDAR_END = date(2050, 12, 31)

LOAD_METADATA_COLUMNS: Columns = {"dt_carga": "timestamp_ntz", "source_file": "string"}
VERSION_COLUMNS: Columns = {
    "dt_inicio": "date",
    "dt_fim": "date",
    "ativo": "boolean",
    "hash_attr": "binary",
}


def ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class Extract:
    """A source system extract, consisting of a business key, attributes and load metadata."""

    name: str
    key: str
    attributes: Columns
    origin: str

    @property
    def columns(self) -> Columns:
        return {self.key: "bigint", **self.attributes, **LOAD_METADATA_COLUMNS}


@dataclass(frozen=True, eq=False)
class Dimension:
    """A type-2 slowly changing dimension: one row per version, valid over ``[dt_inicio, dt_fim)``.

    ``title`` is the attribute used as a member's display name, and ``renamed`` maps extract
    column names to dimension column names where the two differ.
    """

    name: str
    label: str
    sk: str
    extract: Extract
    title: str
    renamed: dict[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.extract.key

    @property
    def attributes(self) -> Columns:
        return {
            self.renamed.get(name, name): data_type
            for name, data_type in self.extract.attributes.items()
        }

    @property
    def columns(self) -> Columns:
        return {
            self.sk: "bigint",
            self.key: "bigint",
            **self.attributes,
            **VERSION_COLUMNS,
        }


@dataclass(frozen=True)
class ForeignKey:
    """A fact table column that references the column of the same name in ``table``."""

    name: str
    column: str
    table: str
    label: str


CUSTOMER_EXTRACT = Extract(
    "stg_cliente",
    "cod_cliente",
    {"nome": "string", "cpf": "string", "email": "string", "dt_nascimento": "date"},
    "OLTP_CLIENTE",
)
PRODUCT_EXTRACT = Extract(
    "stg_produto",
    "cod_produto",
    {"descricao": "string", "categoria": "string", "preco": MONEY},
    "OLTP_PRODUTO",
)
SELLER_EXTRACT = Extract(
    "stg_vendedor",
    "cod_vendedor",
    {"nome": "string", "regiao": "string", "dt_admissao": "date"},
    "OLTP_VENDEDOR",
)
SUPPLIER_EXTRACT = Extract(
    "stg_fornecedor",
    "cod_fornecedor",
    {"nome_fornecedor": "string", "cnpj": "string", "cidade": "string", "uf": "string"},
    "OLTP_FORNECEDOR",
)
SALES_EXTRACT = Extract(
    "stg_vendas",
    "cod_venda",
    {
        "cod_cliente": "bigint",
        "cod_produto": "bigint",
        "cod_vendedor": "bigint",
        "dt_venda": "date",
        "qtde": "int",
        "valor_unitario": MONEY,
    },
    "OLTP_VENDAS",
)
EXTRACTS = (
    CUSTOMER_EXTRACT,
    PRODUCT_EXTRACT,
    SELLER_EXTRACT,
    SUPPLIER_EXTRACT,
    SALES_EXTRACT,
)

DIM_CUSTOMER = Dimension(
    "dim_cliente", "Cliente", "cliente_sk", CUSTOMER_EXTRACT, "nome"
)
DIM_PRODUCT = Dimension(
    "dim_produto",
    "Produto",
    "produto_sk",
    PRODUCT_EXTRACT,
    "descricao",
    {"preco": "preco_atual"},
)
DIM_SELLER = Dimension(
    "dim_vendedor", "Vendedor", "vendedor_sk", SELLER_EXTRACT, "nome"
)
DIM_SUPPLIER = Dimension(
    "dim_fornecedor", "Fornecedor", "fornecedor_sk", SUPPLIER_EXTRACT, "nome_fornecedor"
)
DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER, DIM_SUPPLIER)
SALE_DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER)

SALE_FIELDS: Columns = {SALES_EXTRACT.key: "bigint", **SALES_EXTRACT.attributes}

SALES_DUMP = "dump_vendas"
SALES_DUMP_COLUMNS: Columns = {
    "linha_id": "bigint",
    **dict.fromkeys(SALE_FIELDS, "string"),
    **LOAD_METADATA_COLUMNS,
}

DIM_DATE = "dim_tempo"
DIM_DATE_COLUMNS: Columns = {
    "data_sk": "int",
    "data_completa": "date",
    "ano": "smallint",
    "trimestre": "tinyint",
    "mes": "tinyint",
    "nome_mes": "string",
    "dia": "tinyint",
    "nome_dia": "string",
    "fim_de_semana": "boolean",
}

FACT_SALES = "fato_vendas"
FACT_SALES_COLUMNS: Columns = {
    "fato_id": "bigint",
    "data_sk": "int",
    "cliente_sk": "bigint",
    "produto_sk": "bigint",
    "vendedor_sk": "bigint",
    "qtde": "int",
    "valor_unitario": MONEY,
    "vl_total": LINE_TOTAL,
    "cod_venda_origem": "bigint",
}
MEASURES = ("qtde", "valor_unitario", "vl_total")

MONTHLY_SUMMARY = "resumo_mes_produto"

REJECTS = "vendas_rejeitadas"
REJECT_COLUMNS: Columns = {
    **SALES_EXTRACT.columns,
    "dt_execucao": "date",
    "motivo": "string",
}

QUARANTINE = "quarentena_vendas"
QUARANTINE_COLUMNS: Columns = {**SALES_EXTRACT.columns, "motivo": "string"}

PRODUCT_COSTS = "custo_produto"
PRODUCT_COST_COLUMNS: Columns = {
    "produto_sk": "bigint",
    "cod_fornecedor": "bigint",
    "custo_unitario": MONEY,
}

RUN_LOG = "etl_log"
RUN_LOG_COLUMNS: Columns = {
    "log_id": "bigint",
    "batch_id": "int",
    "package_name": "string",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "status": "string",
    "records_processed": "bigint",
    "error_message": "string",
}
EXPORTED_RUN_LOG_COLUMNS: Columns = {**RUN_LOG_COLUMNS, "records_processed": "int"}

WEB_EVENTS = "events"
WEB_EVENT_COLUMNS: Columns = {
    "event_id": "bigint",
    "ts": "timestamp_ntz",
    "user_id": "bigint",
    "event_type": "string",
}

STOCK_LEVELS = "posicoes_estoque"
STOCK_LEVEL_COLUMNS: Columns = {
    "cod_produto": "bigint",
    "dt_posicao": "date",
    "estoque": "bigint",
    "prazo_dias": "int",
}

CAMPAIGN_AUDIENCE = "publico_campanhas"
CAMPAIGN_AUDIENCE_COLUMNS: Columns = {
    "campanha": "string",
    "cod_cliente": "bigint",
    "dt_inicio": "date",
    "dt_fim": "date",
    "tratado": "boolean",
    "custo": MONEY,
}

WAREHOUSE_TABLES: dict[str, Columns] = {
    **{extract.name: extract.columns for extract in EXTRACTS},
    **{dimension.name: dimension.columns for dimension in DIMENSIONS},
    DIM_DATE: DIM_DATE_COLUMNS,
    FACT_SALES: FACT_SALES_COLUMNS,
    REJECTS: REJECT_COLUMNS,
    RUN_LOG: RUN_LOG_COLUMNS,
}

UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    *((extract.name, (extract.key,)) for extract in EXTRACTS),
    *((dimension.name, (dimension.sk,)) for dimension in DIMENSIONS),
    *((dimension.name, (dimension.key, "dt_fim")) for dimension in DIMENSIONS),
    (FACT_SALES, ("fato_id",)),
    (FACT_SALES, ("cod_venda_origem",)),
    (RUN_LOG, ("log_id",)),
)

FOREIGN_KEYS = (
    ForeignKey(
        "FK_FATO_DIM_CLIENTE", DIM_CUSTOMER.sk, DIM_CUSTOMER.name, DIM_CUSTOMER.label
    ),
    ForeignKey(
        "FK_FATO_DIM_PRODUTO", DIM_PRODUCT.sk, DIM_PRODUCT.name, DIM_PRODUCT.label
    ),
    ForeignKey(
        "FK_FATO_DIM_VENDEDOR", DIM_SELLER.sk, DIM_SELLER.name, DIM_SELLER.label
    ),
    ForeignKey("FK_FATO_DIM_TEMPO", "data_sk", DIM_DATE, "Data"),
)

# Maximum string length per extract column, in characters.
LENGTH_LIMITS = {
    "nome": 200,
    "nome_fornecedor": 200,
    "email": 200,
    "descricao": 300,
    "categoria": 100,
    "regiao": 100,
    "cidade": 100,
    "cpf": 11,
    "cnpj": 14,
    "uf": 2,
    "source_file": 255,
}
