"""Generate a synthetic corpus, text rules, searches and intentionally malformed messages."""

import json

from tests.awkward.draw import row, some, with_duplicates
from tests.support.build import at, document, message

_WORDS = (
    "banco de dados BD sgbd Redes rede ações AÇÃO ação ́ para a o saúde pública"
    ' computadores 42 pré-teste <b> R&D amp "citação" d\'água 数据 😀 \n , algoritmos \\ \r\n'
).split(" ") + ["banco de dados", "banco com dados", "saúde pública"]

_LABELS = ["FG_C01. Ler", "FG_C01. Ler bem", "FG_C02. Agir", "FG_C03", "", None]

_INVALID_FIELDS = [
    {"ano": "2019"},
    {"ano": 2019.5},
    {"ano": 2**31},
    {"numero": True},
    {"id": 5},
    {"grau": None},
    {"componente": "fg"},
    {"anulada": 0},
    {"alternativas": {"F": "x"}},
    {"alternativas": {"A": None}},
    {"alternativas": ["x"]},
    {"competencias": ["x", None]},
    {"competencias": "x"},
    {"midia": [{"pagina": 1, "tipo": "tabela", "conversao": "latex"}, {"pagina": 1}]},
    {"midia": [None]},
    {"origem": {"pdf": "a.pdf"}},
    {"origem": []},
]
_TOLERATED_FIELDS = [
    {"ano": 2019.0},
    {"gabarito": None, "grau": ""},
    {"texto_completo": "x"},
    {"Ano": None, "a.b": {"c": 1}},
    {"origem": {"pdf": "", "pagina_inicio": -1, "pagina_fim": 0, "texto_completo": 1}},
    {
        "midia": [{"pagina": 1, "tipo": "imagem", "conversao": "pendente", "url": "x"}]
        * 2
    },
]


def _generate_text(rng, max_terms):
    return " ".join(some(rng, _WORDS, max_terms))


def _generate_question(rng, number):
    slug = rng.choice(["medicina"] * 3 + ["eng-civil", "letras"])
    full_id = f"{rng.choice(['2021', '2025', 'bvz00-2021', 'BVZ'])}-{slug}-ce-q{number}"
    fields = row(
        rng,
        ano=[2025, 2025, 2021, 2019],
        area=["Saúde", "Artes", "a=b"],
        curso=[
            "Medicina",
            "medicina",
            "Medicina ",
            "Eng Civil",
            "Eng civil",
            'A, "B"\nC',
            "",
        ],
        grau=["Bacharelado", "Licenciatura", "", None],
        componente=["FG", "FG", "CE"],
        tipo_questao=["objetiva", "discursiva"],
        anulada=[False, False, True],
        texto_base=[
            _generate_text(rng, 20),
            _generate_text(rng, 300),
            "x" * 400 + " rede",
            "",
            None,
        ],
        enunciado=[
            _generate_text(rng, 12),
            _generate_text(rng, 12),
            "Assinale: a rede.",
            " assinale a REDE ",
            "",
        ],
        alternativas=[
            {letter: _generate_text(rng, 4) for letter in "DBEAC"},
            {"B": ""},
            {},
            None,
        ],
        gabarito=["A", "", None],
        padrao_resposta=["segredo " + _generate_text(rng, 8), None],
        tem_midia_nao_textual=[True, False, None],
        midia=[[{"pagina": 1, "tipo": "imagem", "conversao": "pendente"}], [], None],
        tabelas_texto=[_generate_text(rng, 5), None],
        objetos_conhecimento=[some(rng, ["Ética", "Arte", None], 3), None],
        competencias=[some(rng, _LABELS, 3), [f"C{number}. Rara"], None],
    )
    short_ids = [f"q{number}", f"a-{number}", f"-{number}-"]
    return document(rng.choice([full_id] * 9 + short_ids), **fields)


def questions(rng):
    return [_generate_question(rng, number) for number in range(90)]


def _generate_payload(rng, ids):
    base_document = document(rng.choice(ids), enunciado=_generate_text(rng, 6))
    text = json.dumps(base_document)
    return rng.choice(
        [
            base_document,
            base_document
            | {
                "grau": "Tecnólogo",
                "alternativas": {"B": _generate_text(rng, 3), "A": ""},
            },
            base_document | rng.choice(_TOLERATED_FIELDS),
            base_document | rng.choice(_INVALID_FIELDS),
            {
                name: base_document[name]
                for name in rng.sample(list(base_document), len(base_document) - 1)
            },
            rng.choice(
                [
                    None,
                    "",
                    " \xa0",
                    "null",
                    "[]",
                    "5",
                    text[:-1],
                    text + "x",
                    f" {text} ",
                ]
            ),
        ]
    )


def question_feed(rng, stored_questions):
    ids = [question["id"] for question in stored_questions[:20]] + [
        "novo",
        "",
        "2030-novo-fg-q01",
    ] * 5
    reject_payloads = [
        {"id": "2030-novo-ce-q09", "motivo": "sem_gabarito"},
        {"motivo": 3},
        "{",
        " ",
        None,
    ]
    rows = []
    offsets = {}
    outlier_ts = at(days=-20_000)
    for number in range(1, 360):
        topic = rng.choice(["questions"] * 8 + ["rejects", "other"])
        topic_partition = (topic, rng.choice([0, 0, 0, 1, 2]))
        offsets[topic_partition] = offsets.get(topic_partition, -1) + 1
        columns = row(
            rng,
            topic=[topic],
            partition_no=[topic_partition[1]],
            offset_no=[offsets[topic_partition]],
            sent_at=[at(number), at(number // 50 * 50), at(number - 20.5)] * 30
            + [outlier_ts],
            msg_key=[*ids, None],
        )
        payload = (
            rng.choice(reject_payloads)
            if topic == "rejects"
            else _generate_payload(rng, ids)
        )
        rows.append(message(number, payload, **columns))
    return with_duplicates(rng, rows)


def searches(rng):
    edge_case_queries = ["segredo", "bancos de dados", "de a", "\xa0", "r " * 151, None]
    empty_filters = [None] * 8 + [[]]
    return [
        row(
            rng,
            search_id=[search_id],
            user_role=["professor", "estudante", "admin"],
            q=[_generate_text(rng, 3)] * 8 + edge_case_queries,
            area=[*empty_filters, ["Saúde", None], ["a=b"]],
            curso=[*empty_filters, ["Medicina", "Medicina", ""], [None]],
            ano=[*empty_filters, [2025, 2019]],
            tipo_questao=[*empty_filters, ["objetiva"]],
            componente=[*empty_filters, ["FG"]],
            competencias=[*empty_filters, _LABELS[:3]],
            objetos_conhecimento=[*empty_filters, ["Ética", "Arte"]],
            include_annulled=[True, False, None],
            page_no=[1] * 6 + [None, None, 2, 3, 0, 1_000, 1_001],
            page_size=[3, 3, 3, 50, 1, None, None, 0, 51],
        )
        for search_id in range(80)
    ]


def text_rules():
    terms = {
        "search_stop": "de a o para com de",
        "label_stop": "para assinale",
        "suffix": "s es e oes ao os a ores s",
        "file_word": "pv gb pr mp gabarito",
        "header_noise": "prova|pagina",
    }
    rules = [(kind, term) for kind in terms for term in terms[kind].split()] + [
        (
            "course",
            "medicina vet",
            "veterinaria",
            "Veterinária",
            "Bacharelado",
            "Agrárias",
        ),
        ("course", "letras", None, "Letras", "Licenciatura", "Educação"),
        ("course", r"\bmedicina\b", "medicina", "Medicina", "Bacharelado", "Saúde"),
        (
            "course",
            "eng(enharia)? civil",
            "eng-civil",
            "Eng. Civil",
            "Bacharelado",
            "Engenharia",
        ),
        ("area", "artes", None, None, None, None),
        ("area", "redes|terra", None, None, None, "Ciências"),
        ("area", "artes|redes", None, None, None, "Artes"),
        ("abbreviation", "eng", "engenharia"),
        ("abbreviation", "eng", "english"),
        ("synonym", "banco", "assento"),
        ("synonym", "banco de dados", "dados"),
        ("synonym", "bd", "dados"),
        ("synonym", "bd", "outro"),
        ("synonym", "a saude publica de", "outro"),
        ("synonym", "sgbd", "outro"),
        ("synonym", "rede", None),
    ]
    return [(rule_id, *rule) for rule_id, rule in enumerate(rules)]
