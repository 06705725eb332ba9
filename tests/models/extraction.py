"""Reference models that parse questions, answer keys and rubrics and assemble documents."""

import re
from collections import Counter
from functools import cache
from itertools import groupby, pairwise
from types import SimpleNamespace

from tests.models import catalog, layout
from tests.models.text import (
    OCR_HEADING_PATTERN,
    STRICT_HEADING_PATTERN,
    is_draft,
    is_illegible,
    is_noise,
    rejoin_split_ligatures,
    repair_ligatures,
    normalize_whitespace,
)
from tests.support.tables import group_rows

OPTION_LETTERS = list("ABCDE")
BULLET_PATTERN = "[O0QÓ©®●○◯@]{1,2}"
LOOSE_BULLET_PATTERN = rf"^\s*({BULLET_PATTERN}|\(\s*[A-E©®]\s*\))"
CITATION_PATTERN = (
    r"(?i)Dispon[ií]vel em|Acesso em|\(adaptado\)|\bp\.\s*\d|,\s*(19|20)\d\d\.?\s*$"
)


def _group_lines_by_file(tables, kind):
    lines = [line for line in tables.exam_lines if line.kind == kind]
    return group_rows(lines, lambda line: line.file_id, lambda line: line.line_no)


def _find_matching_indices(texts, pattern):
    return [i for i, text in enumerate(texts) if re.search(pattern, text)]


def repair_text(tables):
    for row in tables.exam_lines:
        yield row.file_id, row.line_no, (
            repaired := repair_ligatures(row.line)
        ), repaired != row.line


@cache
def _get_denoised_lines(tables):
    lines_by_file = {}
    for file_id, rows in _group_lines_by_file(tables, "prova").items():
        pages = group_rows(rows, lambda row: row.page)
        draft_pages = {
            n
            for n, page in pages.items()
            if is_draft("".join(f"{r.line}\n" for r in page))
        }
        header = layout.get_booklet_header(tables, file_id)
        repaired = [
            SimpleNamespace(**{**vars(r), "line": repair_ligatures(r.line)}, table=None)
            for r in rows
        ]
        lines_by_file[file_id] = [
            r
            for r in repaired
            if r.page not in draft_pages and not is_noise(r.line, header)
        ]
    return lines_by_file


def drop_noise_lines(tables):
    for file_id, rows in _get_denoised_lines(tables).items():
        yield from (
            (file_id, row.line_no, row.page, row.line, row.is_ocr) for row in rows
        )


def _find_headings(rows):
    """Return (is_essay, numero, is_noisy) for each accepted heading, keyed by line_no."""
    accepted = {}
    has_ocr = any(row.is_ocr for row in rows)
    for row in rows:
        strict_match = STRICT_HEADING_PATTERN.match(row.line)
        if heading_match := strict_match or (
            has_ocr and OCR_HEADING_PATTERN.match(row.line)
        ):
            ocr_corrections = {
                "O": "0",
                "S": "5",
                "B": "8",
                "I": "1",
                "L": "1",
                "|": "1",
            }
            digits = "".join(
                ocr_corrections.get(c, c) for c in heading_match[2].upper()
            )
            number = int(digits if int(digits) <= 60 else digits[:2])
            previous_numbers = [
                0,
                *(n for is_essay, n, _ in accepted.values() if not is_essay),
            ]
            if (
                strict_match
                or heading_match[1]
                or number - previous_numbers[-1] in (1, 2, 3)
            ):
                accepted[row.line_no] = (
                    bool(heading_match[1]),
                    number,
                    not strict_match,
                )
    return accepted


def accept_headings(tables):
    for file_id, rows in _group_lines_by_file(tables, "prova").items():
        yield from (
            (file_id, line_no, *heading)
            for line_no, heading in _find_headings(rows).items()
        )


def _split_segments(all_rows):
    headings_by_line = _find_headings(all_rows)
    rows = [row for row in all_rows if row.line.strip()]
    headings = {
        i: headings_by_line[r.line_no][:2]
        for i, r in enumerate(rows)
        if r.line_no in headings_by_line
    }
    duplicates = {
        a for a, b in pairwise(headings) if headings[a] == headings[b] and b - a <= 3
    }
    starts = [i for i in headings if i not in duplicates]
    numbers = {i: headings[i][1] for i in starts if not headings[i][0]}
    survey_starts = _find_matching_indices(
        [row.line for row in rows], r"(?i)QUEST\s*I\s*ON[ÁA]RIO\s+DE\s+PERCEP"
    )
    cutoffs = [i for i in survey_starts if starts and i >= starts[0]]
    cutoffs += [
        b for b in numbers if any(a < b and numbers[a] > numbers[b] for a in numbers)
    ]
    end = min(cutoffs, default=len(rows))
    for seq, (start, stop) in enumerate(
        pairwise([*(i for i in starts if i < end), end]), 1
    ):
        segment_rows = rows[start:stop]
        yield SimpleNamespace(
            seq=seq,
            is_essay=headings[start][0],
            numero=headings[start][1],
            pages=sorted({row.page for row in segment_rows}),
            touches_ocr=any(row.is_ocr for row in segment_rows),
            body=[
                row.line for row in segment_rows[1:] if not getattr(row, "table", None)
            ],
            markers=[row for row in segment_rows if getattr(row, "table", None)],
        )


@cache
def _get_raw_segments(tables):
    lines_by_file = _group_lines_by_file(tables, "prova")
    return [
        (file_id, question)
        for file_id in lines_by_file
        for question in _split_segments(lines_by_file[file_id])
    ]


def segment_questions(tables):
    for file_id, q in _get_raw_segments(tables):
        span = (q.pages[0], q.pages[-1], q.touches_ocr)
        yield file_id, q.seq, q.is_essay, q.numero, *span, "\n".join(q.body)


def _find_lettered_boundaries(body):
    runs = []
    for start in _find_matching_indices(body, r"^\s*A(\s|$)"):
        run = [start]
        for letter in "BCDE":
            next_indices = [
                i
                for i in _find_matching_indices(body, rf"^\s*{letter}(\s|$)")
                if i > run[-1]
            ]
            if not next_indices:
                break
            run.append(next_indices[0])
        runs.append(run)
    return max(([*run, len(body)] for run in runs if len(run) >= 4), default=None)


def _find_bulleted_boundaries(body):
    bullet_indices = _find_matching_indices(body, LOOSE_BULLET_PATTERN)
    prompt_indices = _find_matching_indices(
        body, "(?i)correto|correta|assinale|afirma|descreve|conclui"
    )
    runs = [
        [i for i in bullet_indices if i > prompt_index][:5]
        for prompt_index in prompt_indices
    ]
    runs.append(_find_matching_indices(body, rf"^\s*{BULLET_PATTERN}\s+\S")[-5:])
    for run in [run for run in runs if len(run) == 5][-1:]:
        footer_indices = _find_matching_indices(
            body, r"^\s*(CANDIDATOS|CADERNO GERAL.*)\s*$"
        )
        return [
            *run,
            min((i for i in footer_indices if i > run[-1]), default=len(body)),
        ]
    return None


def _parse_options(question):
    """Return a question's option style, first option line index and option texts."""
    strategies = (
        [] if question.is_essay else [("letters", _find_lettered_boundaries, r"^\s*.")]
    )
    if strategies and question.touches_ocr:
        strategies.append(("bullets", _find_bulleted_boundaries, LOOSE_BULLET_PATTERN))
    for style, find_boundaries, marker_pattern in strategies:
        if boundaries := find_boundaries(question.body):
            spans = [
                re.sub(marker_pattern, "", "\n".join(question.body[a:b]))
                for a, b in pairwise(boundaries)
            ]
            return (
                style,
                boundaries[0],
                [re.sub(r"\s*\n\s*", " ", span).strip() for span in spans],
            )
    return None, len(question.body), []


def _iter_option_rows(tables, target_style):
    for file_id, question in _get_raw_segments(tables):
        style, start, texts = _parse_options(question)
        if style == target_style:
            yield from (
                (file_id, question.seq, *pair, start + 1)
                for pair in zip(OPTION_LETTERS, texts)
            )


def lettered_options(tables):
    return _iter_option_rows(tables, "letters")


def bulleted_options(tables):
    return _iter_option_rows(tables, "bullets")


def _split_passage_and_statement(question):
    text = "\n".join(question.body[: _parse_options(question)[1]])
    paragraphs = [
        re.sub(r"\s*\n\s*", " ", part).strip() for part in text.split("\n ") if part
    ]
    split_index = max(
        (i + 1 for i in _find_matching_indices(paragraphs[:-1], CITATION_PATTERN)),
        default=0,
    )
    return (
        "\n\n".join(paragraphs[:split_index]),
        "\n\n".join(paragraphs[split_index:]),
        len(paragraphs),
    )


def split_passage(tables):
    return [
        (file_id, q.seq, *_split_passage_and_statement(q))
        for file_id, q in _get_raw_segments(tables)
    ]


def read_answer_keys(tables):
    for file_id, rows in _group_lines_by_file(tables, "gabarito").items():
        tokens = [row.line.strip().upper() for row in rows if row.line.strip()]
        answers_by_format = {"pairs": {}, "grid": {}}
        for token, answer in pairwise(tokens):
            number_match = re.fullmatch(r"(?:QUEST[ÃA]O\s+)?([0-9]{1,2})", token)
            if number_match and re.fullmatch(r"[A-E]|ANULADA|\*+|-+", answer):
                answers_by_format["pairs"][int(number_match[1])] = answer
        runs = groupby(tokens, lambda token: bool(re.fullmatch("[0-9]{1,9}", token)))
        for (is_numeric, numbers), (_, next_run) in pairwise(
            (k, list(run)) for k, run in runs
        ):
            answers = [
                token.replace("ANULADO", "ANULADA")
                for token in next_run[: len(numbers)]
            ]
            if (
                is_numeric
                and len(next_run) >= len(numbers)
                and {*answers} <= {*OPTION_LETTERS, "ANULADA"}
            ):
                answers_by_format["grid"].update(zip(map(int, numbers), answers))
        key_format = "grid" if len(answers_by_format["grid"]) >= 20 else "pairs"
        yield from (
            (file_id, *entry, key_format)
            for entry in answers_by_format[key_format].items()
        )


def split_rubrics(tables):
    for file_id, rows in _group_lines_by_file(tables, "padrao").items():
        text = rejoin_split_ligatures("\n".join(row.line for row in rows))
        _, *sections = re.split(r"(?i)PADR[ÃA]O\s+(?:DE\s+)?RESPOSTA", text)
        for ordinal, section in enumerate(sections, 1):
            section = re.sub(r"(?is)QUEST[ÃA]O\s+DISCURSIVA\s+\d.*", "", section)
            header_pattern = (
                r"(?is)\n\s*(NOVEMBRO|FORMA[ÇC][ÃA]O GERAL|COMPONENTE ESPEC).*"
            )
            section = re.sub(header_pattern, "", section)
            yield file_id, ordinal, normalize_whitespace(section)


@cache
def _build_lookups(tables):
    """Index paired files by (booklet, role), and answer keys and rubrics by file and number."""
    lookups = SimpleNamespace(keys={}, rubrics={})
    lookups.companions = {row[:2]: row[3] for row in catalog.pair_files(tables)}
    for file_id, number, answer, _ in read_answer_keys(tables):
        lookups.keys.setdefault(file_id, {})[number] = answer
    for file_id, ordinal, rubric in split_rubrics(tables):
        lookups.rubrics.setdefault(file_id, {})[ordinal] = rubric
    return lookups


def choose_matrix_version(tables):
    lookups = _build_lookups(tables)
    for file_id in catalog.resolve_booklet_courses(tables):
        matrix_id = lookups.companions.get((file_id, "matrix"))
        answer_key = lookups.keys.get(lookups.companions[file_id, "key"], {})
        version_scores = [
            (
                sum(row[3] == answer_key.get(item) for item, row in version.items()),
                len(version),
                -number,
            )
            for number, version in enumerate(
                layout.get_matrix_versions(tables).get(matrix_id, []), 1
            )
        ]
        if version_scores:
            matches, size, version = max(version_scores)
            accepted = 5 * matches >= 4 * size
            yield file_id, matrix_id, -version, size, matches, matches / size, accepted


def _get_reject_reason(doc, previous_docs):
    failures = {
        "texto_ilegivel_encoding_pdf (requer OCR)": is_illegible(
            "".join([doc.passage, doc.statement, *doc.options])
        ),
        "enunciado_vazio": not doc.statement,
        "alternativas_incompletas(0)": not doc.is_essay and not doc.options,
        "sem_gabarito": not doc.is_essay and doc.entry is None,
        f"gabarito_{doc.entry}_sem_alternativa": doc.entry
        in OPTION_LETTERS[len(doc.options) :],
        "id_duplicado": any(other.id == doc.id for other in previous_docs),
    }
    return next((reason for reason, failed in failures.items() if failed), None)


def _build_documents(booklet):
    docs = list(_split_segments(booklet.lines))
    for i, doc in enumerate(docs):
        doc.kind = "discursiva" if doc.is_essay else "objetiva"
        doc.options = _parse_options(doc)[2]
        doc.passage, doc.statement, _ = _split_passage_and_statement(doc)
        doc.entry = None if doc.is_essay else booklet.key.get(doc.numero)
        doc.letter = doc.entry if doc.entry in OPTION_LETTERS else None
        essay_no = sum(other.is_essay for other in docs[: i + 1])
        doc.rubric = booklet.rubrics.get(essay_no) if doc.is_essay else None
        doc.span = (doc.pages[0], doc.pages[-1], "ocr" if doc.touches_ocr else "texto")
        matrix_row = None if doc.is_essay else (booklet.matrix or {}).get(doc.numero)
        doc.matrix_answer, *doc.official = matrix_row[3:] if matrix_row else [None] * 4
        doc.source = "oficial" if matrix_row else "ausente"
        is_general = doc.numero <= (2 if doc.is_essay else 8)
        if matrix_row:
            is_general = (matrix_row[4] or matrix_row[5])[:3] == "FG_"
        doc.component = "FG" if is_general else "CE"
        id_suffix = f"{doc.kind[0].replace('o', 'q')}{doc.numero:02}"
        doc.id = "-".join(
            [str(booklet.ano), booklet.slug, doc.component.lower(), id_suffix]
        )
        doc.reason = _get_reject_reason(doc, docs[:i])
    return docs


def _validate_booklet(booklet):
    booklet.docs = _build_documents(booklet)
    valid_docs = [doc for doc in booklet.docs if not doc.reason]
    booklet.ocr_pages = len({line.page for line in booklet.lines if line.is_ocr})
    booklet.expected = sum(answer.isalpha() for answer in booklet.key.values())
    booklet.recovered = sum(not doc.is_essay for doc in valid_docs)
    booklet.held_back = (
        booklet.ocr_pages > 0 and 5 * booklet.recovered < 3 * booklet.expected
    )
    booklet.valid = [] if booklet.held_back else valid_docs


@cache
def _build_booklets(tables):
    lookups = _build_lookups(tables)
    courses = catalog.resolve_booklet_courses(tables)
    matrices = {
        row[0]: layout.get_matrix_versions(tables)[row[1]][row[2] - 1]
        for row in choose_matrix_version(tables)
        if row[-1]
    }
    ids_with_pages = {page.file_id for page in tables.exam_pages}
    booklets = [
        SimpleNamespace(**vars(catalog.get_source_files(tables)[file_id]))
        for file_id in courses
    ]
    booklets_by_exam = group_rows(
        booklets, lambda b: (b.ano, courses[b.file_id][0]), lambda b: b.name
    )
    for exam_booklets in booklets_by_exam.values():
        primary_id = exam_booklets[0].file_id
        for booklet in exam_booklets:
            get_lines = (
                layout.extract_booklet_lines
                if booklet.file_id in ids_with_pages
                else _get_denoised_lines
            )
            booklet.lines = get_lines(tables).get(booklet.file_id, [])
            booklet.slug, booklet.curso, booklet.grau, booklet.area, _ = courses[
                primary_id
            ]
            booklet.key = lookups.keys.get(lookups.companions[primary_id, "key"], {})
            booklet.rubrics = lookups.rubrics.get(
                lookups.companions[primary_id, "rubric"], {}
            )
            booklet.matrix = matrices.get(primary_id)
            booklet.chosen = False
            _validate_booklet(booklet)
        max(exam_booklets, key=lambda b: len(b.valid)).chosen = True
    return booklets


def _get_draft_documents(tables):
    return [
        (booklet, doc) for booklet in _build_booklets(tables) for doc in booklet.docs
    ]


def assemble_documents(tables):
    for b, d in _get_draft_documents(tables):
        text_fields = (d.passage, d.statement, "\n".join(d.options))
        answer_fields = (d.entry, d.letter, d.entry == "ANULADA", d.rubric)
        yield b.file_id, d.seq, b.ano, b.slug, d.kind, d.numero, *text_fields, *answer_fields, *d.span


def join_official_metadata(tables):
    for b, d in _get_draft_documents(tables):
        yield b.file_id, d.seq, d.id, d.component, *d.official, d.source


def question_media(tables):
    labels = {row[:2]: row[3] for row in layout.classify_page_media(tables)}
    for b, d in _get_draft_documents(tables):
        items = [
            (m.page, "tabela", "markdown", m.table.markdown, m.table.text)
            for m in d.markers
        ]
        for page in d.pages:
            label = labels.get((b.file_id, page))
            if label and (label == "imagem" or page not in [m.page for m in d.markers]):
                items.append((page, label, "pendente", None, None))
        yield from (
            (b.file_id, d.seq, number, *item) for number, item in enumerate(items, 1)
        )


def reject_reasons(tables):
    return [(b.file_id, d.seq, d.id, d.reason) for b, d in _get_draft_documents(tables)]


def coverage_gate(tables):
    for b in _build_booklets(tables):
        coverage = b.recovered / b.expected if b.expected else 1.0
        yield b.file_id, b.ocr_pages, b.expected, b.recovered, coverage, b.held_back


def extraction_report(tables):
    for b in _build_booklets(tables):
        answer_matches = [
            d.matrix_answer == d.entry
            for d in b.docs
            if d.source == "oficial" and d.entry
        ]
        agreement = (
            (answer_matches.count(True), answer_matches.count(False))
            if b.matrix
            else (None, None)
        )
        counts = (len(b.valid), len(b.docs) - len(b.valid), len(b.key), len(b.rubrics))
        yield b.file_id, b.ano, b.slug, *counts, *agreement, b.chosen


def union_rejects(tables):
    for b, d in _get_draft_documents(tables):
        if b.chosen and (d.reason or b.held_back):
            detail = (
                f"{b.recovered}/{b.expected} objetivas; provavel mistura de colunas"
            )
            reason = d.reason or f"ocr_cobertura_insuficiente({detail})"
            level = "question" if d.reason else "booklet"
            yield b.file_id, d.seq, d.id, level, reason, b.path, d.pages[0]


def extract_exam_corpus(tables):
    selected_booklets = sorted(
        (b for b in _build_booklets(tables) if b.chosen), key=lambda b: b.ano
    )
    valid_docs = [(b, d) for b in selected_booklets for d in b.valid]
    name_counts = Counter((b.slug, b.curso) for b, _ in valid_docs)
    ranked_names = sorted(
        name_counts,
        key=lambda k: (-name_counts[k], -sum(w[0].isupper() for w in k[1].split())),
    )
    canonical_names = dict(reversed(ranked_names))
    keys_with_media = {row[:2] for row in question_media(tables)}
    for b, d in valid_docs:
        exam_fields = (b.ano, b.area, canonical_names[b.slug], b.grau)
        question_fields = (d.component, d.kind, d.numero, d.entry == "ANULADA")
        text_fields = (d.passage, d.statement, "\n".join(d.options), d.letter, d.rubric)
        has_media = (b.file_id, d.seq) in keys_with_media
        yield d.id, *exam_fields, *question_fields, *text_fields, has_media, d.official[
            0
        ], d.source, b.path, *d.span
