"""The question document schema, defined once for both Spark column types and JSON validation."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

OPTION_LETTERS = ("A", "B", "C", "D", "E")

# Derived during store migration. Messages may include this field, but their value is ignored.
CATCH_ALL_FIELD = "texto_completo"


@dataclass(frozen=True)
class FieldSchema:
    """The type and constraints of a JSON value.

    An OBJECT is either a struct with fixed `members`, or a map whose `keys` all share the
    `element` schema for their values.
    """

    kind: str
    required: bool = False
    nullable: bool = False
    allowed: tuple[str, ...] = ()
    members: dict[str, FieldSchema] = field(default_factory=dict)
    keys: tuple[str, ...] = ()
    element: FieldSchema | None = None

    @property
    def is_container(self) -> bool:
        """Whether this field is an object or an array."""
        return self.kind in ("OBJECT", "ARRAY")

    @property
    def spark_type(self) -> str:
        """The Spark SQL type of this field, as a DDL string."""
        if self.members:
            return f"STRUCT<{self.columns}>"
        if self.keys:
            return f"MAP<STRING, {self.element.spark_type}>"
        if self.element:
            return f"ARRAY<{self.element.spark_type}>"
        return self.kind

    @property
    def columns(self) -> str:
        """The member fields as a DDL schema string."""
        return ", ".join(
            f"{name} {schema.spark_type}" for name, schema in self.members.items()
        )


def _required(schema: FieldSchema) -> FieldSchema:
    return replace(schema, required=True)


def _enum_schema(*allowed: str) -> FieldSchema:
    return FieldSchema("STRING", allowed=allowed)


def _object_schema(**members: FieldSchema) -> FieldSchema:
    return FieldSchema("OBJECT", members=members)


_STRING = FieldSchema("STRING")
_NULLABLE_STRING = FieldSchema("STRING", nullable=True)
_STRING_ARRAY = FieldSchema("ARRAY", element=_STRING)
_INTEGER = FieldSchema("INT")
_BOOLEAN = FieldSchema("BOOLEAN")

MEDIA_ITEM_SCHEMA = _object_schema(
    pagina=_required(_INTEGER),
    tipo=_required(_enum_schema("imagem", "diagrama_ou_tabela", "tabela")),
    conversao=_required(_enum_schema("pendente", "latex", "mermaid", "markdown")),
    conteudo=_NULLABLE_STRING,
)

PROVENANCE_SCHEMA = _object_schema(
    pdf=_required(_STRING),
    pagina_inicio=_required(_INTEGER),
    pagina_fim=_required(_INTEGER),
    pdf_gabarito=_NULLABLE_STRING,
    pdf_padrao_resposta=_NULLABLE_STRING,
)

# Field names and enum values are in Portuguese to match the documents' wire format.
DOCUMENT_SCHEMA = _object_schema(
    id=_required(_STRING),
    ano=_required(_INTEGER),
    area=_required(_STRING),
    curso=_required(_STRING),
    grau=_STRING,
    componente=_required(_enum_schema("FG", "CE")),
    tipo_questao=_required(_enum_schema("objetiva", "discursiva")),
    numero=_required(_INTEGER),
    anulada=_required(_BOOLEAN),
    texto_base=_STRING,
    enunciado=_required(_STRING),
    alternativas=FieldSchema("OBJECT", keys=OPTION_LETTERS, element=_STRING),
    gabarito=_NULLABLE_STRING,
    padrao_resposta=_NULLABLE_STRING,
    tem_midia_nao_textual=_BOOLEAN,
    midia=FieldSchema("ARRAY", element=MEDIA_ITEM_SCHEMA),
    tabelas_texto=_STRING,
    objetos_conhecimento=_STRING_ARRAY,
    competencias=_STRING_ARRAY,
    habilidades=_STRING_ARRAY,
    fonte_metadados=_enum_schema("oficial", "inferido", "ausente"),
    origem=_required(PROVENANCE_SCHEMA),
    extracao=_enum_schema("texto", "ocr"),
    extrator_versao=_STRING,
)
