"""Reference models for page layout: media, gutters, tables, reading order and matrices."""

import re
from functools import cache
from types import SimpleNamespace

from tests.models import catalog
from tests.models.text import (
    OCR_HEADING_PATTERN,
    STRICT_HEADING_PATTERN,
    is_draft,
    is_illegible,
    is_noise,
    repair_ligatures,
    normalize_whitespace,
)
from tests.support.tables import group_rows

DIAGRAM_LABEL = "diagrama_ou_tabela"


def _group_pages_by_file(tables, kind):
    pages = [page for page in tables.exam_pages if page.kind == kind]
    return group_rows(pages, lambda page: page.file_id, lambda page: page.page)


def _get_page_text(page):
    return "".join(block.text for block in page.blocks)


def _box_dimensions(box):
    return box.x1 - box.x0, box.y1 - box.y0


def _box_area(box):
    return (box.x1 - box.x0) * (box.y1 - box.y0)


def _classify_page(page):
    page_area = page.width * page.height
    shapes = [
        box
        for box in page.drawings
        if min(_box_dimensions(box)) > 4 and _box_area(box) < page_area / 2
    ]
    rules = [
        (None, is_draft(_get_page_text(page))),
        ("imagem", any(_box_area(image) >= 0.03 * page_area for image in page.images)),
        (DIAGRAM_LABEL, len(shapes) in range(13, 81)),
    ]
    return next((label for label, is_match in rules if is_match), None)


def classify_page_media(tables):
    for file_id, pages in _group_pages_by_file(tables, "prova").items():
        labels = [_classify_page(page) for page in pages]
        suppressed_label = (
            DIAGRAM_LABEL if 5 * labels.count(DIAGRAM_LABEL) > 4 * len(labels) else None
        )
        for page, label in zip(pages, labels):
            yield file_id, page.page, is_draft(_get_page_text(page)), (
                None if label == suppressed_label else label
            )


def detect_gutter(tables):
    for page in tables.exam_pages:
        if page.ocr_words is None:
            continue
        words = [
            w for w in page.ocr_words if 0.1 * page.height < w.y0 < 0.92 * page.height
        ]
        candidates = []
        for percent in range(35, 66):
            x = page.width * percent / 100
            min_side_count = min(
                sum(w.x1 <= x for w in words), sum(w.x0 >= x for w in words)
            )
            crossing_count = sum(w.x0 < x < w.x1 for w in words)
            if 4 * min_side_count > len(words) >= 40 and 50 * crossing_count < len(
                words
            ):
                candidates.append((crossing_count, percent, x))
        yield page.file_id, page.page, len(words), *min(
            candidates, default=(0, None, None)
        )[1:]


def _extract_tables(page):
    dimensions = map(_box_dimensions, page.drawings)
    if sum((h <= 2.5 and w >= 40) or (w <= 2.5 and h >= 20) for w, h in dimensions) < 4:
        return
    for grid_no, grid in enumerate(page.grids, 1):
        cleaned = [
            [normalize_whitespace((cell or "").replace("|", "/")) for cell in row]
            for row in grid.cells
        ]
        rows = list(filter(any, cleaned))
        num_cols = max(map(len, rows), default=0)
        nonempty_cells = [cell for row in rows for cell in row if cell]
        checks = [
            _box_area(grid) <= 0.6 * (page.width * page.height),
            min(len(rows), num_cols) >= 2,
            len(nonempty_cells) >= max(4, len(rows) * num_cols / 2),
            all(
                len(c) <= 160 and not re.search(r"(?i)QUEST[ÃA]O\s*\d", c)
                for c in nonempty_cells
            ),
        ]
        if all(checks):
            lines = [
                "| " + " | ".join((row + [""] * num_cols)[:num_cols]) + " |"
                for row in rows
            ]
            lines.insert(1, "|" + "---|" * num_cols)
            yield SimpleNamespace(
                box=grid,
                grid_no=grid_no,
                markdown="\n".join(lines),
                text=" ".join(nonempty_cells),
            )


def tables_to_markdown(tables):
    for file_id, pages in _group_pages_by_file(tables, "prova").items():
        for page in pages:
            for table in _extract_tables(page):
                yield file_id, page.page, table.grid_no, table.markdown, table.text


def _match_blocks_to_tables(blocks, page_tables):
    """Yield (block, matched table or None, overlap ratio, whether it is the table's first block)."""
    seen = []
    for block in blocks:
        matched_table, matched_overlap = None, None
        for table in reversed(page_tables):
            overlap_width = min(block.x1, table.box.x1) - max(block.x0, table.box.x0)
            overlap_height = min(block.y1, table.box.y1) - max(block.y0, table.box.y0)
            overlap = (
                max(overlap_width, 0)
                * max(overlap_height, 0)
                / max(_box_area(block), 1)
            )
            if overlap > 0.6:
                matched_table, matched_overlap = table, overlap
        yield block, matched_table, matched_overlap, matched_table not in seen
        seen.append(matched_table)


def overlap_blocks_tables(tables):
    for file_id, pages in _group_pages_by_file(tables, "prova").items():
        for page in pages:
            matches = enumerate(
                _match_blocks_to_tables(page.blocks, list(_extract_tables(page))), 1
            )
            for block_no, (_, table, overlap, is_first) in matches:
                if table:
                    yield file_id, page.page, block_no, table.grid_no, overlap, is_first


def _copy_block_with_text(block, text, is_title=False):
    return SimpleNamespace(**{**vars(block), "text": text, "is_title": is_title})


def _find_title_blocks(blocks):
    candidates = [
        _copy_block_with_text(b, b.text.strip().split("\n")[0].strip(), True)
        for b in blocks
    ]
    return [block for block in candidates if STRICT_HEADING_PATTERN.match(block.text)]


def _is_in_right_column(block, page):
    return (block.x0 + block.x1) / 2 >= page.width / 2


def _order_blocks(blocks, page):
    left_edges = [title.x0 for title in _find_title_blocks(blocks)[:2]]
    if left_edges and max(left_edges) - min(left_edges) > page.width / 4:
        return True, sorted(
            blocks, key=lambda block: (_is_in_right_column(block, page), block.y0)
        )
    return False, blocks


def _split_block_lines(block):
    first, *rest = block.text.removesuffix("\n").split("\n")
    return [" " + first.lstrip(), *rest] if block.text else []


def reading_order(tables):
    for file_id, pages in _group_pages_by_file(tables, "prova").items():
        rows = []
        for page in pages:
            is_two_column, blocks = _order_blocks(page.blocks, page)
            rows += [
                (page.page, is_two_column, line)
                for block in blocks
                for line in _split_block_lines(block)
            ]
        yield from ((file_id, line_no, *row) for line_no, row in enumerate(rows, 1))


def _merge_page_headings(page):
    titles = _find_title_blocks(page.blocks)
    if not titles:
        return [_copy_block_with_text(block, block.text) for block in page.ocr_blocks]

    def strip_duplicate_heading(b):
        first_line, _, rest = b.text.partition("\n")
        nearby_titles = [t for t in titles if t.x0 - 40 < b.x1 and b.x0 < t.x1 + 40]
        overlaps_title = any(t.y0 - 2 < b.y1 and b.y0 < t.y1 + 2 for t in nearby_titles)
        return _copy_block_with_text(
            b,
            (
                rest
                if overlaps_title and OCR_HEADING_PATTERN.match(first_line)
                else b.text
            ),
        )

    body_blocks = [
        block
        for block in map(strip_duplicate_heading, page.ocr_blocks)
        if block.text.strip()
    ]
    left_edges = [
        column[0].x0
        for column in group_rows(
            body_blocks, lambda b: _is_in_right_column(b, page)
        ).values()
    ]
    spanning_blocks = [
        block for block in body_blocks if block.x0 < page.width / 2 < block.x1
    ]
    is_two_column = (
        10 * len(spanning_blocks) < len(body_blocks)
        and max(left_edges) - min(left_edges) > page.width / 4
    )
    return sorted(
        body_blocks + titles,
        key=lambda block: (
            is_two_column and _is_in_right_column(block, page),
            block.y0,
        ),
    )


def merge_ocr_headings(tables):
    for page in tables.exam_pages:
        if page.ocr_blocks is not None:
            for block_no, block in enumerate(_merge_page_headings(page), 1):
                yield page.file_id, page.page, block_no, block.is_title, block.text.removesuffix(
                    "\n"
                )


def get_booklet_header(tables, file_id):
    return catalog.resolve_booklet_courses(tables).get(file_id, (None, None))[1]


def _extract_page_lines(page, header):
    is_ocr = is_illegible(_get_page_text(page))
    blocks = page.blocks
    if is_ocr:
        blocks = [] if page.ocr_blocks is None else _merge_page_headings(page)
    page_tables = [] if is_ocr else list(_extract_tables(page))
    for block, table, _, is_first in _match_blocks_to_tables(
        _order_blocks(blocks, page)[1], page_tables
    ):
        clean_lines = [
            line
            for line in map(repair_ligatures, _split_block_lines(block))
            if not is_noise(line, header)
        ]
        for line in [None] * is_first if table else clean_lines:
            yield SimpleNamespace(page=page.page, line=line, is_ocr=is_ocr, table=table)


@cache
def extract_booklet_lines(tables):
    """Return each booklet's cleaned lines by file id. Table marker lines have `table` set."""
    lines_by_file = {}
    for file_id, pages in _group_pages_by_file(tables, "prova").items():
        header = get_booklet_header(tables, file_id)
        lines = [
            line
            for p in pages
            if not is_draft(_get_page_text(p))
            for line in _extract_page_lines(p, header)
        ]
        for number, marker in enumerate((line for line in lines if line.table), 1):
            marker.line = f" [[TABELA:{number}]]"
        for number, line in enumerate(lines, 1):
            line.line_no = number
        lines_by_file[file_id] = lines
    return lines_by_file


def layout_to_lines(tables):
    for file_id, lines in extract_booklet_lines(tables).items():
        yield from (
            (file_id, row.line_no, row.page, row.line, row.is_ocr) for row in lines
        )


def _parse_codes(cells, prefix):
    matches = filter(
        None, (re.search(rf"(FG\s*)?({prefix}\d\d\..*)", cell) for cell in cells)
    )
    return [("FG_" if match[1] else "") + match[2] for match in matches]


def matrix_rows(tables):
    answers = {**{word: word for word in [*"ABCDE", "ANULADA"]}, "ANULADO": "ANULADA"}
    for file_id, pages in _group_pages_by_file(tables, "matriz").items():
        rows = [row for page in pages for grid in page.grids for row in grid.cells]
        for row_no, row in enumerate(rows, 1):
            cells = [
                normalize_whitespace((cell or "").replace("_", " ")) for cell in row
            ]
            item_numbers = [
                int(cell) for cell in cells[:3] if cell.isdecimal() and len(cell) <= 2
            ]
            values = (
                "".join(
                    [answers[c.upper()] for c in cells if c.upper() in answers][:1]
                ),
                "".join(_parse_codes(cells, "C")[:1]).partition(":")[0].strip(),
                "".join(_parse_codes(cells, "H")[:1]),
                "\n".join(_parse_codes(cells, "OC")),
            )
            if item_numbers and any(values):
                yield file_id, row_no, item_numbers[0], *values


@cache
def get_matrix_versions(tables):
    """Return each matrix file's versions as dicts mapping item number to its `matrix_rows` row."""
    versions_by_file = {}
    for row in matrix_rows(tables):
        versions = versions_by_file.setdefault(row[0], [{}])
        if row[2] in versions[-1]:
            versions.append({})
        versions[-1][row[2]] = row
    return versions_by_file


def split_matrix_versions(tables):
    for versions in get_matrix_versions(tables).values():
        for version_no, version in enumerate(versions, 1):
            yield from ((*row[:2], version_no, *row[2:4]) for row in version.values())
