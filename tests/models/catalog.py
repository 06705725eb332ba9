"""Reference models for links, the manifest, file names, course resolution and file pairing."""

import re
import unicodedata
from collections import Counter
from fractions import Fraction
from functools import cache
from html.parser import HTMLParser
from types import SimpleNamespace
from urllib.parse import urlsplit

from tests.support.tables import group_rows, get_rules, get_rule_terms

STOP_WORDS = {"de", "da", "do", "das", "dos", "e", "em", "a", "o", "para"}


def _parse_anchors(html):
    """Return (href, text) for each anchor that is closed before another anchor opens."""
    tags = [SimpleNamespace(href=None, closes=False, text="")]
    parser = HTMLParser()

    def handle_tag(name, attributes=None):
        if name == "a":
            href = dict(attributes or []).get("href")
            tags.append(SimpleNamespace(href=href, closes=attributes is None, text=""))

    parser.handle_starttag = parser.handle_endtag = handle_tag
    parser.handle_data = lambda text: setattr(tags[-1], "text", tags[-1].text + text)
    parser.feed(html or "")
    return [
        (tag.href, tag.text)
        for tag, next_tag in zip(tags, tags[1:])
        if tag.href and next_tag.closes
    ]


def extract_links(tables):
    for page in tables.listing_pages:
        pdf_links = [
            link
            for link in _parse_anchors(page.html)
            if re.search(r"(?i)\.pdf($|\?)", link[0])
        ]
        for link_no, (href, text) in enumerate(pdf_links, 1):
            yield page.page_id, link_no, href.replace("http://", "https://"), " ".join(
                text.split()
            )


def _extract_first_number(*searches):
    matches = [
        match for pattern, text in searches for match in re.findall(pattern, text)
    ]
    return int(matches[0]) if matches and int(matches[0]) < 2**31 else None


@cache
def _build_links(tables):
    tab_years = {page.page_id: page.tab_year for page in tables.listing_pages}
    links = []
    for page_id, link_no, url, label in extract_links(tables):
        url_lower, label_lower = url.lower(), label.lower()
        type_rules = [
            ("gabarito", "/gabaritos/" in url_lower),
            ("padrao", "/padrao_resposta/" in url_lower),
            ("prova", "/provas/" in url_lower),
            (
                "padrao",
                "padr" in label_lower
                or re.search("padrao|/pr_|pad_resp|prd_", url_lower),
            ),
            (
                "gabarito",
                "gabarito" in label_lower
                or "_gb_" in url_lower
                or "gab" in url_lower.split("/")[-1],
            ),
            ("prova", True),
        ]
        variants = [
            name
            for name in ("ledor", "ampliada", "libras")
            if name in label_lower or name in url_lower
        ]
        link = SimpleNamespace(page_id=page_id, link_no=link_no, url=url, rotulo=label)
        link.order = (-tab_years[page_id], page_id, link_no)
        link.tipo = next(kind for kind, matched in type_rules if matched)
        link.variante = ["normal", *variants][-1]
        link.versao = _extract_first_number(
            (r"_(?:pv|gb|prova|gabarito)_?(\d+)\.pdf", url_lower),
            (r"\d+$", label_lower),
        )
        link.ano = (
            _extract_first_number((r"/(20\d\d)/", url), (r"/(20\d\d)_", url))
            or tab_years[page_id]
        )
        link.arquivo = urlsplit(url).path.split("/")[-1]
        links.append(link)
    return links


def classify_links(tables):
    for link in _build_links(tables):
        yield link.page_id, link.link_no, link.url, link.tipo, link.variante, link.versao, link.ano, link.arquivo


def build_manifest(tables):
    for url, links in group_rows(
        _build_links(tables), lambda link: link.url, lambda link: link.order
    ).items():
        first = links[0]
        preferred = min(links, key=lambda link: link.variante != "normal")
        yield url, first.ano, first.tipo, preferred.variante, first.versao, preferred.rotulo, first.arquivo


def _iter_normal_entries(tables):
    for url, year, kind, variant, _, _, name in build_manifest(tables):
        if variant == "normal":
            yield url, year, kind, f"{year}/{kind}/{name}"


def pending_files(tables):
    existing_paths = {file.path for file in tables.exam_files}
    return [
        entry
        for entry in _iter_normal_entries(tables)
        if entry[-1] not in existing_paths
    ]


def manifest_size(tables):
    size_by_path = {file.path: file.size_bytes for file in tables.exam_files}
    entries = list(_iter_normal_entries(tables))
    for year, group in {
        **group_rows(entries, lambda entry: entry[1]),
        None: entries,
    }.items():
        sizes = [size_by_path.get(entry[-1]) for entry in group]
        total_bytes = sum(filter(None, sizes))
        yield year, len(sizes), sizes.count(None), total_bytes, total_bytes / 1e6


def norm(name):
    ascii_name = "".join(
        c for c in unicodedata.normalize("NFKD", name.lower()) if c.isascii()
    )
    return " ".join(re.findall(r"[^_\-.\s]+", ascii_name.removesuffix(".pdf")))


def _extract_content_words(name):
    return [word for word in norm(name).split() if word not in STOP_WORDS]


def _tokenize_name(tables, name):
    expansions = {
        rule.term: rule.target
        for rule in get_rules(tables, "abbreviation", "target")[::-1]
    }
    ignored_words = get_rule_terms(tables, "file_word") | set(
        map(str, range(2000, 2100))
    )
    words = {
        expansions.get(word, word)
        for word in _extract_content_words(name)
        if word not in ignored_words
    }
    return {word.rstrip("s") if len(word) > 4 else word for word in words}


def _get_file_names(tables):
    return {file.file_id: file.path.split("/")[-1] for file in tables.exam_files}


def normalize_names(tables):
    for file_id, name in _get_file_names(tables).items():
        tokens = " ".join(sorted(_tokenize_name(tables, name)))
        yield file_id, norm(name), "-".join(_extract_content_words(name)), tokens


def _match_first_rule(rules, name):
    return [rule for rule in rules if re.search(rule.term, norm(name))][:1]


def match_course_registry(tables):
    registry = get_rules(tables, "course", "target", "curso", "grau", "area")
    for file_id, name in _get_file_names(tables).items():
        for rule in _match_first_rule(registry, name):
            degrees = ("Licenciatura", "Bacharelado")
            explicit_degrees = [
                candidate for candidate in degrees if candidate.lower() in norm(name)
            ]
            degree = [*explicit_degrees, rule.grau][0]
            slug = (
                rule.target
                if degree == rule.grau
                else f"{rule.target}-{degree.lower()}"
            )
            yield file_id, rule.rule_id, slug, rule.curso, degree, rule.area


def _resolve_area(tables, name):
    matches = _match_first_rule(get_rules(tables, "area", "area"), name)
    return (matches[0].rule_id, matches[0].area) if matches else (None, "Outras áreas")


def classify_area(tables):
    return [
        (file_id, *_resolve_area(tables, name))
        for file_id, name in _get_file_names(tables).items()
    ]


def _capitalize_first(text):
    return text[:1].upper() + text[1:]


def _extract_header_candidate(tables, block):
    match [line for line in map(str.strip, block.text.split("\n")) if line]:
        case [number, text] if number.isdecimal() and not text.isdecimal():
            if len(text) in range(3, 71) and not _match_first_rule(
                get_rules(tables, "header_noise"), text
            ):
                return text
    return None


def detect_running_header(tables):
    pages = [
        page
        for page in tables.exam_pages
        if page.kind == "prova" and 3 <= page.page <= 16
    ]
    for file_id, file_pages in group_rows(
        pages, lambda p: p.file_id, lambda p: p.page
    ).items():
        edge_blocks = [
            block
            for page in file_pages
            for block in (*page.blocks[:3], *page.blocks[-3:])
        ]
        candidate_counts = Counter(
            filter(
                None,
                (_extract_header_candidate(tables, block) for block in edge_blocks),
            )
        )
        for text, count in candidate_counts.most_common(1):
            words = text.split()
            if not any(map(str.islower, text)):
                first, *rest = text.lower().split()
                words = [
                    _capitalize_first(first),
                    *(w if w in STOP_WORDS else _capitalize_first(w) for w in rest),
                ]
            if count >= 4:
                yield file_id, " ".join(words), count


@cache
def get_source_files(tables):
    """Return files with a valid path, keyed by file ID, each with ano, name, path and role."""
    sources = {}
    for file in tables.exam_files:
        if path_match := re.fullmatch(
            r"([0-9]{4})/(prova|gabarito|padrao)/([^/]*\.pdf)", file.path
        ):
            year, folder, name = path_match.groups()
            role = {"prova": "booklet", "gabarito": "key", "padrao": "rubric"}[folder]
            is_first_version = name.lower().endswith(("_pv.pdf", "_pv_1.pdf"))
            if (year, role, is_first_version) == ("2025", "booklet", False):
                role = "matrix" if "_MP_" in name else "skipped"
            sources[file.file_id] = SimpleNamespace(
                file_id=file.file_id,
                ano=int(year),
                name=name,
                path=file.path,
                role=role,
            )
    return sources


def _infer_course(tables, name, header):
    stem = re.sub(r"(?i)^\d{4}_|_pv(_\d+)?$", "", name.removesuffix(".pdf"))
    title = header or " ".join(map(_capitalize_first, norm(stem).split()))
    degree_patterns = {
        "Licenciatura": "licenciatura",
        "Tecnólogo": "tecnolog|tecnico",
        "Bacharelado": "",
    }
    degree = next(
        d
        for d, pattern in degree_patterns.items()
        if re.search(pattern, f"{norm(name)} {norm(title)}")
    )
    course = re.sub(r"(?i)\(.*?\)|bacharelado|licenciatura", "", title).strip(" -")
    if degree == "Tecnólogo":
        course = _capitalize_first(
            re.sub(r"(?i)^tecnologia\s+(em|de|da|do)?\s*", "", course) or course
        )
    slug = "-".join(_extract_content_words(course)) + "-licenciatura" * (
        degree == "Licenciatura"
    )
    return (
        slug,
        course,
        degree,
        _resolve_area(tables, course)[1],
        "cabecalho" if header else "arquivo",
    )


@cache
def resolve_booklet_courses(tables):
    """Return (slug, curso, grau, area, origin) for each booklet, keyed by file ID."""
    registry_courses = {
        row[0]: (*row[2:], "registro") for row in match_course_registry(tables)
    }
    headers = {file_id: name for file_id, name, _ in detect_running_header(tables)}
    return {
        file_id: registry_courses.get(file_id)
        or _infer_course(tables, file.name, headers.get(file_id))
        for file_id, file in get_source_files(tables).items()
        if file.role == "booklet"
    }


def resolve_course(tables):
    return [
        (file_id, *course)
        for file_id, course in resolve_booklet_courses(tables).items()
    ]


def pair_files(tables):
    sources = get_source_files(tables)
    tokens = {
        file_id: _tokenize_name(tables, file.name) for file_id, file in sources.items()
    }
    registry_slugs = {row[0]: row[2] for row in match_course_registry(tables)}
    files_by_year_role = group_rows(
        sources.values(), lambda f: (f.ano, f.role), lambda f: f.name
    )
    for file_id, (slug, *_) in resolve_booklet_courses(tables).items():
        year, booklet_tokens = sources[file_id].ano, tokens[file_id]
        for role in ("key", "rubric", "matrix")[: 3 if year == 2025 else 2]:
            candidate_ids = [
                file.file_id for file in files_by_year_role.get((year, role), [])
            ]
            registry_matches = [
                c
                for c in candidate_ids
                if role != "matrix" and registry_slugs.get(c) == slug
            ]
            jaccard_scores = [
                (
                    Fraction(
                        len(booklet_tokens & tokens[c]),
                        len(booklet_tokens | tokens[c]) or 1,
                    ),
                    c,
                )
                for c in candidate_ids
            ]
            fuzzy_matches = sorted(
                (pair for pair in jaccard_scores if pair[0] >= Fraction(2, 5)),
                reverse=True,
            )
            if registry_matches:
                yield file_id, role, "registry", registry_matches[0], None
            elif not fuzzy_matches:
                yield file_id, role, "none", None, None
            elif fuzzy_matches[1:] and fuzzy_matches[0][0] - fuzzy_matches[1][
                0
            ] < Fraction(1, 20):
                yield file_id, role, "ambiguous", None, float(fuzzy_matches[0][0])
            else:
                yield file_id, role, "similar", fuzzy_matches[0][1], float(
                    fuzzy_matches[0][0]
                )
