"""The data model: members, expenses, reference months and snapshots.

Table and column names are Portuguese because the source and its consumers use them. *Deputado* is a
member, *despesa* an expense, *fornecedor* a supplier, *partido* a party, *UF* a state and *carga* a
load; ``valor_documento``, ``valor_liquido`` and ``valor_glosa`` are the gross, net and disallowed amounts.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from typing import Literal, NamedTuple

Columns = Mapping[str, str]

TEXT = "string"
INTEGER = "bigint"
DATE = "date"
TIMESTAMP = "timestamp"
AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"

MEMBER_ID = "id_deputado"
MEMBER_LABELS = ("nome_deputado", "sigla_partido", "sigla_uf")
SUPPLIER_ID = "cnpj_cpf_fornecedor"
CATEGORY = "tipo_despesa"
NET_AMOUNT = "valor_liquido"
AMOUNT_COLUMNS = ("valor_documento", "valor_liquido", "valor_glosa")

# The month requested by the load, which can differ from the record's own `ano` and `mes`.
MONTH_KEY = ("ano_referencia", "mes_referencia")
MONTH_COLUMNS = dict.fromkeys(MONTH_KEY, INTEGER)


def to_ddl(columns: Columns) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


class Month(NamedTuple):
    """A reference month."""

    year: int
    month: int

    @classmethod
    def parse(cls, text: str) -> Month:
        """Parse a ``YYYY-MM`` string."""
        first_day = datetime.strptime(text, "%Y-%m")
        return cls(first_day.year, first_day.month)

    @property
    def serial(self) -> int:
        """A sequential index that increases by one each month."""
        return 12 * self.year + self.month - 1

    def through(self, end: Month) -> list[Month]:
        """Return every month from this one to ``end``, inclusive."""
        return [
            Month(serial // 12, serial % 12 + 1)
            for serial in range(self.serial, end.serial + 1)
        ]

    def __str__(self) -> str:
        return f"{self.year}-{self.month:02d}"


class Snapshot(NamedTuple):
    """One day's full extract of the member list, or of one month's expenses."""

    entity: str
    year: int | None
    month: int | None
    day: date

    @property
    def period(self) -> Month | None:
        """The reference month, if the snapshot has one."""
        return (
            None
            if self.year is None or self.month is None
            else Month(self.year, self.month)
        )


SNAPSHOT_COLUMNS = {"entidade": TEXT, **MONTH_COLUMNS, "dt_carga": DATE}


def get_latest_snapshots(snapshots: Iterable[Snapshot]) -> list[Snapshot]:
    """Return the latest snapshot for each entity and reference month."""
    oldest_first = sorted(snapshots, key=lambda snapshot: snapshot.day)
    return list(
        {
            (snapshot.entity, snapshot.year, snapshot.month): snapshot
            for snapshot in oldest_first
        }.values()
    )


class Field(NamedTuple):
    """A mapping from a field in the API's JSON records to a typed column."""

    source: str
    column: str
    kind: str


@dataclass(frozen=True)
class Entity:
    """The schema and deduplication rules for one type of raw record."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    keep: Literal["first", "last"]
    period: tuple[str, ...] = ()

    @property
    def columns(self) -> Columns:
        """The column name and data type of each field."""
        return {field.column: field.kind for field in self.fields}

    @property
    def attributes(self) -> list[str]:
        """The names of the non-key columns."""
        return [column for column in self.columns if column not in self.key]

    @property
    def bronze_columns(self) -> Columns:
        """The Bronze schema: the raw record, its snapshot and its position in that snapshot."""
        return {
            "posicao": INTEGER,
            **dict.fromkeys(self.period, INTEGER),
            "dt_carga": DATE,
            "registro": TEXT,
        }

    @property
    def silver_columns(self) -> Columns:
        """The Silver schema: the typed columns followed by the load metadata."""
        return {
            **self.columns,
            **dict.fromkeys(self.period, INTEGER),
            "data_carga": TIMESTAMP,
        }


# The fields that the API publishes for a member, and their column names.
MEMBERS = Entity(
    name="deputados",
    fields=(
        Field("id", "id_deputado", INTEGER),
        Field("uri", "uri_deputado", TEXT),
        Field("nome", "nome_deputado", TEXT),
        Field("siglaPartido", "sigla_partido", TEXT),
        Field("uriPartido", "uri_partido", TEXT),
        Field("siglaUf", "sigla_uf", TEXT),
        Field("idLegislatura", "id_legislatura", INTEGER),
        Field("urlFoto", "url_foto", TEXT),
        Field("email", "email", TEXT),
    ),
    key=("id_deputado",),
    keep="first",
)

# The fields that the API publishes for an expense, and their column names.
EXPENSES = Entity(
    name="despesas",
    fields=(
        Field("idDeputado", "id_deputado", INTEGER),
        Field("ano", "ano", INTEGER),
        Field("mes", "mes", INTEGER),
        Field("tipoDespesa", "tipo_despesa", TEXT),
        Field("codDocumento", "cod_documento", INTEGER),
        Field("tipoDocumento", "tipo_documento", TEXT),
        Field("codTipoDocumento", "cod_tipo_documento", INTEGER),
        Field("dataDocumento", "data_documento", DATE),
        Field("numDocumento", "num_documento", TEXT),
        Field("valorDocumento", "valor_documento", AMOUNT_TYPE),
        Field("urlDocumento", "url_documento", TEXT),
        Field("nomeFornecedor", "nome_fornecedor", TEXT),
        Field("cnpjCpfFornecedor", "cnpj_cpf_fornecedor", TEXT),
        Field("valorLiquido", "valor_liquido", AMOUNT_TYPE),
        Field("valorGlosa", "valor_glosa", AMOUNT_TYPE),
        Field("numRessarcimento", "num_ressarcimento", TEXT),
        Field("codLote", "cod_lote", INTEGER),
        Field("parcela", "parcela", INTEGER),
    ),
    key=("id_deputado", "ano", "mes", "cod_documento", "cod_lote", "parcela"),
    keep="last",
    period=MONTH_KEY,
)


def _select_silver_columns(entity: Entity, names: str) -> Columns:
    return {name: entity.silver_columns[name] for name in names.split()}


MEMBER_TABLE = "dim_deputado"
FACT_TABLE = "fato_despesas"

# The tables of the star schema, with their columns in the published order.
GOLD_TABLES = {
    MEMBER_TABLE: _select_silver_columns(
        MEMBERS,
        """id_deputado nome_deputado sigla_partido sigla_uf id_legislatura uri_deputado uri_partido url_foto email
        data_carga""",
    ),
    "dim_partido": _select_silver_columns(MEMBERS, "sigla_partido"),
    "dim_fornecedor": _select_silver_columns(
        EXPENSES, "cnpj_cpf_fornecedor nome_fornecedor"
    ),
    "dim_tipo_despesa": _select_silver_columns(EXPENSES, "tipo_despesa"),
    FACT_TABLE: _select_silver_columns(
        EXPENSES,
        """id_deputado ano mes ano_referencia mes_referencia tipo_despesa cod_documento tipo_documento
        cod_tipo_documento data_documento num_documento valor_documento valor_liquido valor_glosa num_ressarcimento
        cod_lote parcela nome_fornecedor cnpj_cpf_fornecedor url_documento data_carga""",
    ),
}
