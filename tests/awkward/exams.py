"""Generate synthetic exam files with similar names and intentionally corrupted pages and lines."""

from itertools import batched

from tests.awkward.draw import row, some

_COURSES = [
    "medicina",
    "Medicina Veterinária",
    "eng_civil",
    "engenharia-civil_licenciatura",
    "TECNOLOGIA EM REDES",
    "tecnologia",
    "letras (noturno) bacharelado",
    "artes_visuais",
    "artes_visuais_e_cenicas",
    "um_dois_tres_quatro_cinco_seis_sete_oito_nove_dez",
    "um_dois_tres_quatro_cinco_seis_sete_oito_nove_dez_onze_doze_treze_catorze",
    "um_dois_tres_quatro_cinco",
    "de",
]
_FILE_NAME_TEMPLATES = {
    "prova": [
        "{year}_{course}_PV",
        "{course}_pv_1",
        "{course}_PV_2",
        "{year}_MP_{course}",
    ],
    "gabarito": ["{year}_GB_{course}", "gabarito {course} final"],
    "padrao": ["{year}_PR_{course}"],
}
_INVALID_PATHS = [
    "notes.txt",
    "2021/prova/a/b.pdf",
    "2021/Prova/a.pdf",
    "2021/prova/a.PDF",
    "21/x/",
]

_GARBLED_TEXT = "ƐƚƵǀǁǆǇǌƌƋƉŽŶŵůŬũ ϬϭϮϯϰϱ"
_BODY_LINES = [
    " Leia o texto a seguir",
    "e o gráfi co com\tatenção, off the questi onário ﬁ nal",
    " Disponível em: https://fonte.example.",
    "Acesso em: 6 mar. 2001. VALID EXAM2021",
    " SILVA, A. Obra. 1999.",
    " É correto afirmar\xad que\x07",
    "A casa é um artigo",
    "ff i x aƟ vo leƩ ra",
]
_NOISE_LINES = [
    "",
    "\xa0 ",
    " 12",
    "*R0221*",
    "Área livre",
    " MEDICINA ",
    "CANDIDATOS",
    _GARBLED_TEXT,
]
_HEADINGS = ["QUESTÃO {}"] * 6 + [
    " questao {:02d} ",
    "QUEST0O{}",
    "QUESTÃO O{}",
    "QUESTÃO {}abcd",
]
_OPTION_MARKERS = ["ABCDE"] * 5 + [
    "ABCD",
    "AABCDE",
    "ABDE",
    "O0Q©●",
    "OOOOOO",
    ["(A)", "( © )"] * 3,
]
_RUBRIC_LINES = [
    "PADRÃO DE RESPOSTA",
    " padrao resposta O aluno",
    "PADRÃO DE",
    "RESPOSTA",
    "deve defi",
    "nir o tema. PADRÃO RESPOSTA",
    "QUESTÃO DISCURSIVA 2",
    " NOVEMBRO",
    "novembro fica",
    "QUESTÃO",
    "discursiva",
    "3 pontos. Pa\x07drão",
    "de",
    "",
]


def exam_files(rng):
    paths = [
        f"{year}/{folder}/{template.format(year=year, course=course)}.pdf"
        for year in (2021, 2025)
        for course in _COURSES
        for folder, templates in _FILE_NAME_TEMPLATES.items()
        for template in templates
        if rng.random() < 0.6
    ]
    return [
        {"file_id": file_id, "path": path, "size_bytes": rng.choice([0, 10**10, None])}
        for file_id, path in enumerate(
            paths + _INVALID_PATHS + ["2021/prova/medicina.pdf"]
        )
    ]


def _generate_booklet_lines(rng):
    number = 0
    yield from some(rng, _BODY_LINES + ["questionário de percepção"], 2)
    for _ in range(rng.randint(0, 9)):
        number = max(1, number + rng.choice([1] * 12 + [0, 3, 4, -1]))
        is_essay = rng.random() < 0.2
        heading = "QUESTÃO DISCURSIVA {}" if is_essay else rng.choice(_HEADINGS)
        for _ in range(rng.choice([1, 1, 1, 2])):
            yield heading.format(number)
            yield from some(rng, _BODY_LINES * 3 + _NOISE_LINES, 5)
        for marker in [] if is_essay else rng.choice(_OPTION_MARKERS):
            yield rng.choice(
                [f" {marker} opção {number}"] * 5 + [marker, f"{marker}\xa0outra "]
            )
            yield from some(rng, _BODY_LINES + _NOISE_LINES[:-1], 1)
    yield from rng.choice(
        [[], ["QUESTI ONÁRIO DE PERCEPÇÃO", "QUESTÃO 30"], ["rascunho"]]
    )


def _key(rng):
    answers = [*"ABCDEABCDE", " e ", "ANULADA"]
    if rng.random() < 0.3:
        for numbers in batched(range(1, rng.choice([20, 21, 31])), 10):
            yield from (f"{number:02d}" for number in numbers)
            yield from rng.choices(answers * 9 + ["ANULADO", "", "X"], k=len(numbers))
        return
    for number in [*range(1, 9), *some(rng, range(1, 120), 3)]:
        yield rng.choice([f"{number}", f"Questão {number:02d}"])
        yield from some(rng, ["", "\xa0"], 1)
        yield rng.choice(answers + ["***", "--", "F", "7"])


def exam_lines(rng, files):
    line_generators = {
        "prova": _generate_booklet_lines,
        "gabarito": _key,
        "padrao": lambda _: some(rng, _RUBRIC_LINES, 24),
    }
    for file in files:
        for kind in (kind for kind in line_generators if f"/{kind}/" in file["path"]):
            scanned_pages = some(rng, range(1, 5), 3)
            for index, line in enumerate(line_generators[kind](rng)):
                page = index // 15 + 1
                yield file[
                    "file_id"
                ], kind, 2 * index + 1, page, line, page in scanned_pages


def _make_bbox(x, y, width, height, **extra_fields):
    return {"x0": x, "y0": y, "x1": x + width, "y1": y + height, **extra_fields}


def _generate_blocks(rng, lines):
    column_offsets = rng.choice([[20], [20], [20, 310], [20, 170, 171]])
    return [
        _make_bbox(
            rng.choice(column_offsets),
            50 * (index // 2),
            260,
            20,
            text="\n".join(block_lines) + "\n",
        )
        for index, block_lines in enumerate(batched(lines, rng.randint(1, 3)))
    ]


def _generate_grid(rng):
    cells = ["a", "1,5", " b|c\n", "d", "", None] * 9 + [
        "Questão 3",
        "x" * 160,
        "x" * 161,
    ]
    rows = [some(rng, cells, 4, least=1) for _ in range(rng.randint(0, 4))]
    return _make_bbox(
        10, rng.choice([0, 58, 90]), 580, rng.choice([80, 80, 700]), cells=rows
    )


def _generate_booklet_page(rng, lines, header):
    is_garbled = rng.random() < 0.25
    is_scanned = rng.random() < (0.9 if is_garbled else 0.1)
    x_positions = rng.choice(
        [[20, 200, 330, 500], [20, 200, 330, 500] * 9 + [280], range(0, 550, 25)]
    )
    y_positions = range(0, 10 * rng.randint(45, 80), 10)
    words = [
        _make_bbox(rng.choice(x_positions), y, 60, 8, text="w") for y in y_positions
    ]
    ruling_lines = [_make_bbox(0, 0, 40, 2.5), _make_bbox(0, 0, 2, 20)] * rng.randint(
        1, 3
    )
    return {
        "kind": "prova",
        "blocks": _generate_blocks(rng, [*lines, *[_GARBLED_TEXT] * is_garbled])
        + header,
        "ocr_blocks": _generate_blocks(rng, lines) if is_scanned else None,
        "ocr_words": words if is_scanned else None,
        "images": some(
            rng,
            [
                _make_bbox(0, 0, 120, 120),
                _make_bbox(0, 0, 119, 120),
                _make_bbox(0, 0, 1, 1),
            ],
            1,
        ),
        "drawings": ruling_lines
        + [_make_bbox(0, 0, 5, 5)] * rng.choice([0, 12, 13, 13, 80, 81]),
        "grids": [_generate_grid(rng) for _ in range(rng.randint(0, 3))],
    }


def _generate_matrix_page(rng):
    rows = [
        row(
            rng,
            lead=[None, "", "Item"],
            item=[str(item)] * 8 + [chr(ord("٠") + item), "3", "100"],
            answer=[*"ABCDEa", "Anulado", None],
            competence=["FG_C01. Ler: texto", "sobra C02.  Agir", "FG C03.", ""],
            skill=["H04. Somar", "FG_H01. Ver", ""],
            topic=["OC05. Ética", "FG_OC06. Arte\nmoderna", None],
        )
        for item in range(1, rng.choice([2, 2, 7]))
    ]
    grids = [
        _make_bbox(
            0, 0, 9, 9, cells=[list(cells.values()) for cells in rows] + [[], ["9"]]
        )
    ]
    return {
        "kind": "matriz",
        "blocks": [],
        "images": [],
        "drawings": [],
        "grids": grids,
    }


def exam_pages(rng, files):
    for file in files:
        pages = []
        if "_MP_" in file["path"]:
            pages = [_generate_matrix_page(rng) for _ in range(rng.randint(0, 9))]
        elif "/prova/" in file["path"] and rng.random() < 0.4:
            title = rng.choice(
                ["CIÊNCIAS  DA TERRA", "Tecnologia em redes", "Prova geral", "ab"]
            )
            header = [_make_bbox(20, 780, 260, 10, text=f" 7\n\n{title} \n")]
            pages = [
                _generate_booklet_page(rng, lines, header)
                for lines in batched(_generate_booklet_lines(rng), 9)
            ]
        for number, page in enumerate(pages, 1):
            yield {
                "file_id": file["file_id"],
                "page": number,
                "width": 600,
                "height": 800,
                **page,
            }
