"""Build the skip-chain CRF graph: candidate name and secret tokens, and the edges between them.

A lowercase word is a candidate if it is a field value or repeats a token with a context cue.
Non-candidates are fixed to the label "other" and serve only as context for the candidates.
"""

import functools
import itertools
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence, Set

import numpy as np

from skillsift.llm.pii_patterns import Span
from skillsift.llm.skip_chain import Graph

LABELS = ("other", "name", "secret")

# Cue words that precede a name or credential, in English, German, French and Spanish.
TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Miss",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Mme",
    "Mlle",
    "Sr",
    "Sra",
)
GREETINGS = (
    "Dear",
    "Hello",
    "Regards",
    "Sincerely",
    "Hallo",
    "Bonjour",
    "Estimado",
    "Estimada",
)
NAME_FIELDS = ("name", "author", "contact", "signed", "nom", "nombre")
CREDENTIAL_FIELDS = (
    "password",
    "passwd",
    "pwd",
    "secret",
    "token",
    "apikey",
    "key",
    "passwort",
)
# Access key prefixes used by well-known services.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "sk_live_")

_SHAPES = (
    _CAPITALISED,
    _UPPER,
    _NUMBER,
    _MIXED,
    _LONG_MIXED,
    _KEY,
    _CUE_WORD,
    _PLAIN,
) = range(8)
_CUES = (
    _NO_CUE,
    _TITLE,
    _GREETING,
    _NAME_FIELD,
    _MAILBOX,
    _SURNAME,
    _CREDENTIAL,
    _COMMON,
) = range(8)
N_FEATURES = len(_SHAPES) + len(_CUES) + len(_SHAPES) * len(_CUES) + 2

_SALUTATIONS = dict.fromkeys(TITLES, _TITLE) | dict.fromkeys(GREETINGS, _GREETING)
_FIELDS = dict.fromkeys(NAME_FIELDS, _NAME_FIELD) | dict.fromkeys(
    CREDENTIAL_FIELDS, _CREDENTIAL
)
_FIRST_NAME_CUES = (_TITLE, _GREETING, _NAME_FIELD)
_CAPITALS = "".join(filter(str.isupper, map(chr, range(0x2000))))
# Matches a word starting with a capital or digit, a field value, or a word's suffix from its first
# digit. The single leading character class lets the regex engine skip other characters quickly.
_CANDIDATE_PATTERN = re.compile(
    rf"[=:{_CAPITALS}\d]"
    r"(?:(?<=\b\w)\w*+"
    r"""|(?<=[=:]) ?["']?(?P<value>[^\s"',;/]{5,}[^\s"',;/.])"""
    r"|(?<=\d)(?P<tail>\w*))"
)
_PRECEDING_FIELD_PATTERN = re.compile(
    r"""([^\W_]++)(?:["']? ?[=:] ?| is | ist | est )["']?$"""
)
_FIELD_ENDINGS = ("=", ":", "= ", ": ", '"', "'", " is ", " ist ", " est ")
# Prefixes that can precede a token with a cue. Separate searches are faster than a combined regex.
_PREFIX_PATTERNS = (
    *(
        re.compile(f"""{separator}["']?""")
        for separator in ("= ?", ": ?", " ist? ", " est ")
    ),
    re.compile(rf"(?:{'|'.join(sorted(_SALUTATIONS, key=len, reverse=True))})[.,]*\s*"),
)
# A credential ends at its closing quote, or else at whitespace, excluding trailing punctuation.
_QUOTED_VALUE_PATTERNS = {
    quote: re.compile(rf"(?:\\.|[^\\\n{quote}])*+(?={quote})") for quote in "\"'"
}
_UNQUOTED_VALUE_PATTERN = re.compile(r"""\S*[^\s"',;.]""")
_TOKEN_PATTERN = re.compile(r"[^\W_]+|\S")
_ARTICLES = "the|an?|der|die|das|eine?|les?|las?|el|los|un[ae]?"
_AFTER_ARTICLE_PATTERN = re.compile(
    rf"\b(?:{_ARTICLES}) (?=([^\W\d_]+))", re.IGNORECASE
)
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_ACCENTS_PATTERN = re.compile(r"[\u0300-\u036f]")
_JOINERS = " -'"
_SENTENCE_BREAKS = (". ", "\n", "! ", "? ")
_CONTEXT_CHARS = 24
_CACHED_CHARS = 32
_COMMON_WORD_MIN_DOCS = 3

# (start, end, shape, normalized form, cue)
_Token = tuple[int, int, int, str, int]
_NO_NODES = np.empty((7, 0), np.int64)


class Candidates:
    """Candidate tokens for a batch of texts, as one :class:`Graph` with no edges between texts.

    ``common_words`` holds the lowercase words known to be ordinary vocabulary in the corpus.
    """

    def __init__(
        self,
        texts: Sequence[str],
        known_spans: Sequence[list[Span]],
        common_words: Set[str],
    ):
        self.first_node, nodes_by_text = [0], [_NO_NODES]
        for text, spans in zip(texts, known_spans):
            nodes_by_text.append(
                _build_nodes(text, spans, common_words, self.first_node[-1])
            )
            self.first_node.append(self.first_node[-1] + nodes_by_text[-1].shape[1])
        nodes = np.hstack(nodes_by_text)
        (
            self.starts,
            self.ends,
            shape,
            cue,
            is_sentence_start,
            is_adjacent,
            first_mention,
        ) = nodes
        right_nodes = np.flatnonzero(is_adjacent)
        adjacent_edges = np.stack([right_nodes - 1, right_nodes])
        repeat_edges = _build_repeat_edges(first_mention)
        anchor_edges = _build_anchor_edges(first_mention, cue)
        # All caps and sentence-initial position are weak signals for repeats of a token with a cue.
        anchored_nodes = anchor_edges[1]
        shape[anchored_nodes[shape[anchored_nodes] == _UPPER]] = _CAPITALISED
        is_sentence_start[anchored_nodes] = False
        features = (shape, cue, shape * len(_CUES) + cue, is_sentence_start)
        feature_offsets = np.cumsum(
            [0, len(_SHAPES), len(_CUES), len(_SHAPES) * len(_CUES)]
        )
        self.graph = Graph(
            np.column_stack(features) + feature_offsets,
            adjacent_edges,
            repeat_edges,
            anchor_edges,
        )


def find_common_words(
    texts: Sequence[str], spans: Sequence[list[Span]]
) -> frozenset[str]:
    """Return the lowercase words that meet the minimum document frequency, ignoring PII spans."""
    masked_texts = map(_mask_spans, texts, spans)
    doc_freq = Counter(
        word for text in masked_texts for word in set(_LETTERS_PATTERN.findall(text))
    )
    return frozenset(
        word
        for word, n in doc_freq.items()
        if n >= _COMMON_WORD_MIN_DOCS and word.islower()
    )


def _build_nodes(
    text: str, spans: list[Span], common_words: Set[str], first_node: int
) -> np.ndarray:
    """Build a matrix with one column per candidate token, numbering nodes from ``first_node``.

    The rows are start, end, shape, cue, whether the token starts a sentence, whether it is adjacent
    to the previous token, and the first node in the text with the same normalized form.
    """
    local_parts = (
        text[a:b].partition("@")[0] for kind, a, b in spans if kind == "email"
    )
    email_words = {
        w
        for local_part in local_parts
        for w in _LETTERS_PATTERN.findall(local_part.lower())
        if len(w) > 2
    }
    text = _mask_spans(text, spans)
    tokens = _add_repeated_mentions(
        text, list(_find_candidate_tokens(text, email_words, common_words))
    )
    if not tokens:
        return _NO_NODES
    starts, ends, shapes, normal_forms, cues = zip(*tokens)
    is_sentence_start = [
        not start or text.endswith(_SENTENCE_BREAKS, 0, start) for start in starts
    ]
    gaps = zip((-2, *ends), starts)
    is_adjacent = [start == end + 1 and text[end] in _JOINERS for end, start in gaps]
    first_node_by_form = {}
    first_mentions = [
        first_node_by_form.setdefault(form, node)
        for node, form in enumerate(normal_forms, first_node)
    ]
    rows = [starts, ends, shapes, cues, is_sentence_start, is_adjacent, first_mentions]
    return np.array(rows, np.int64)


def _build_repeat_edges(first_mention: np.ndarray) -> np.ndarray:
    """Build edges from each mention of a word to its next mention, sorted by target node."""
    order = np.argsort(first_mention, kind="stable")
    pairs = np.stack([order[:-1], order[1:]])
    pairs = pairs[:, first_mention[pairs[0]] == first_mention[pairs[1]]]
    return pairs.take(np.argsort(pairs[1]), axis=1)


def _build_anchor_edges(first_mention: np.ndarray, cue: np.ndarray) -> np.ndarray:
    """Build edges from a word's first mention with a cue to each of its mentions without one."""
    has_cue = (cue != _NO_CUE) & (cue != _COMMON)
    n_nodes = len(cue)
    first_with_cue = np.full(n_nodes, n_nodes)
    np.minimum.at(first_with_cue, first_mention[has_cue], np.flatnonzero(has_cue))
    anchors = first_with_cue[first_mention]
    anchored_nodes = np.flatnonzero(~has_cue & (anchors < n_nodes))
    return np.stack([anchors[anchored_nodes], anchored_nodes])


def _find_candidate_tokens(
    text: str, email_words: Set[str], common_words: Set[str]
) -> list[_Token]:
    """Return the tokens that qualify as candidates by their own shape or context."""
    cues, separators = _find_context_cues(text)
    tokens = []
    for start, end in _iter_candidate_spans(text, separators, common_words):
        analyze_token = (
            _get_shape_and_normal_form_cached
            if end - start <= _CACHED_CHARS
            else _get_shape_and_normal_form
        )
        shape, normal_form = analyze_token(text[start:end])
        cue = cues.get(start) or (_MAILBOX if normal_form in email_words else _NO_CUE)
        tokens.append((start, end, shape, normal_form, cue))
    if cues or email_words:
        _refine_token_cues(text, tokens, common_words)
    return tokens


def _refine_token_cues(text: str, tokens: list[_Token], common_words: Set[str]) -> None:
    """Tag surnames and common words in ``tokens``, in place.

    Greeting and email cues also match ordinary words, as in "Hello World". They are overridden if
    the word also appears lowercase in the text and follows an article or is in ``common_words``.
    """
    get_vocabulary = functools.cache(lambda: set(_LETTERS_PATTERN.findall(text)))
    get_nouns = functools.cache(lambda: set(_AFTER_ARTICLE_PATTERN.findall(text)))
    previous_end, previous_cue = -2, _NO_CUE
    for i, (start, end, shape, normal_form, cue) in enumerate(tokens):
        is_adjacent = start == previous_end + 1 and text[previous_end] in _JOINERS
        if is_adjacent and previous_cue in _FIRST_NAME_CUES:
            cue = cue or _SURNAME
        elif cue in (_GREETING, _MAILBOX) and shape <= _UPPER:
            word = text[start:end].lower()
            if word in get_vocabulary() and (
                word in common_words or word in get_nouns()
            ):
                cue = _COMMON
        tokens[i] = start, end, shape, normal_form, cue
        previous_end, previous_cue = end, cue


def _find_context_cues(text: str) -> tuple[dict[int, int], list[re.Match]]:
    """Return cues keyed by offset, and the sorted separator matches that precede a credential."""
    cues, separators = {}, []
    for pattern in _PREFIX_PATTERNS:
        for match in pattern.finditer(text):
            offset = match.end()
            if cue := _cue_in(text[max(0, offset - _CONTEXT_CHARS) : offset]):
                cues[offset] = cue
            if cue == _CREDENTIAL:
                separators.append(match)
    return cues, sorted(separators, key=re.Match.end)


def _iter_candidate_spans(
    text: str, separators: list[re.Match], common_words: Set[str]
) -> Iterator[tuple[int, int]]:
    """Yield the spans of complete credential values and the candidates around them, in order."""
    cursor = 0
    for separator in separators:
        start = separator.end()
        if start <= cursor:
            continue
        quoted = separator[0][-1] in _QUOTED_VALUE_PATTERNS and _QUOTED_VALUE_PATTERNS[
            separator[0][-1]
        ].match(text, start)
        value = quoted or _UNQUOTED_VALUE_PATTERN.match(text, start)
        if not value or not value[0].strip("=:> "):
            continue
        if quoted or not _is_prose(separator[0], value[0], common_words):
            yield from _iter_candidates(text, cursor, start)
            yield value.span()
            cursor = value.end()
    yield from _iter_candidates(text, cursor, len(text))


def _is_prose(separator: str, value: str, common_words: Set[str]) -> bool:
    """Return whether the value is just prose, as in "the key is lost" or "the key: to wait"."""
    if separator.startswith(" "):
        return value.rstrip("!?:)").replace("-", "").isalpha()
    return separator == ": " and value in common_words


def _iter_candidates(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    for match in _CANDIDATE_PATTERN.finditer(text, start, end):
        if not match.lastindex:
            yield match.span()
        elif match.lastgroup == "value":
            yield match.span("value")
        else:
            yield _find_word_start(text, match.start()), match.end()


def _find_word_start(text: str, offset: int) -> int:
    while offset and (text[offset - 1].isalnum() or text[offset - 1] == "_"):
        offset -= 1
    return offset


def _add_repeated_mentions(text: str, tokens: list[_Token]) -> list[_Token]:
    """Add all mentions of tokens with a cue, replacing overlapping tokens that lack PII evidence."""
    anchors = [token for token in tokens if token[4] not in (_NO_CUE, _COMMON)]
    if not anchors:
        return tokens
    access_keys = (token for token in tokens if token[2] == _KEY)
    selected, occupied = [], bytearray(len(text))
    for token in itertools.chain(
        anchors, access_keys, _find_mentions(text, anchors), tokens
    ):
        start, end = token[:2]
        if occupied.find(1, start, end) < 0:
            occupied[start:end] = b"\1" * (end - start)
            selected.append(token)
    return sorted(selected)


def _find_mentions(text: str, anchors: list[_Token]) -> Iterator[_Token]:
    """Yield case- and accent-insensitive matches of the anchors, each with its anchor's shape."""
    shapes, lengths = {}, {}
    for start, end, shape, normal_form, _ in anchors:
        shapes.setdefault(normal_form, shape)
        lengths.setdefault(_fold(_TOKEN_PATTERN.search(text, start, end)), set()).add(
            end - start
        )
    for match in _TOKEN_PATTERN.finditer(text):
        if (prefix := _fold(match)) not in lengths:
            continue
        start = match.start()
        for length in sorted({len(match[0]), *lengths[prefix]}, reverse=True):
            word = text[start : start + length]
            end = start + length
            if end > len(text) or (
                end < len(text) and text[end - 1 : end + 1].isalnum()
            ):
                continue
            if (normal_form := _get_shape_and_normal_form(word)[1]) in shapes:
                yield start, end, shapes[normal_form], normal_form, _NO_CUE


def _fold(match: re.Match | None) -> str:
    word = match[0] if match else ""
    return word.lower() if word.isascii() else _get_shape_and_normal_form(word)[1]


def _get_shape_and_normal_form(token: str) -> tuple[int, str]:
    """Return a token's shape and its normalized form (case-folded, with accents stripped)."""
    decomposed = unicodedata.normalize("NFKD", token.casefold())
    normal_form = (
        decomposed if decomposed.isascii() else _ACCENTS_PATTERN.sub("", decomposed)
    )
    if token in _SALUTATIONS or normal_form in _FIELDS:
        return _CUE_WORD, normal_form
    if len(token) >= 16 and token.startswith(KEY_PREFIXES):
        return _KEY, normal_form
    if token.replace("-", "").isalpha():
        return (
            _UPPER
            if token.isupper()
            else _CAPITALISED if token[0].isupper() else _PLAIN
        ), normal_form
    if token.isdigit():
        return _NUMBER, normal_form
    return _LONG_MIXED if len(token) >= 16 else _MIXED, normal_form


_get_shape_and_normal_form_cached = functools.lru_cache(maxsize=1 << 16)(
    _get_shape_and_normal_form
)


def _cue_in(before: str) -> int:
    if before.endswith(_FIELD_ENDINGS):
        field = _PRECEDING_FIELD_PATTERN.search(before)
        return _FIELDS.get(field[1].lower(), _NO_CUE) if field else _NO_CUE
    words = before.rsplit(None, 1)
    return _SALUTATIONS.get(words[-1].rstrip(".,"), _NO_CUE) if words else _NO_CUE


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for _, start, end in sorted(spans, key=lambda span: span[1]):
        if end > cursor:
            parts += [text[cursor:start], " " * (end - max(start, cursor))]
            cursor = end
    return "".join([*parts, text[cursor:]])
