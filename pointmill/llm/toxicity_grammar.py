"""A weighted grammar for scoring abusive clauses.

Each token is mapped to its possible roles, and five transducers are composed into one. Each path
through it selects a single insult or threat in the clause, which is upweighted if it targets a
person and downweighted if it is negated or in reported speech. The weight of a clause is the sum
over these paths.
"""

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from enum import IntEnum, auto
from functools import cache, cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pointmill.llm.arrays import segment_ids, unpack_lists
from pointmill.llm.transducers import Arc, Transducer


class TokenRole(IntEnum):
    """The grammar's input and output symbols."""

    OTHER = auto()
    LINK = auto()
    PERSON = auto()
    INTENT = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    INSULT = auto()
    HARM = auto()
    # Emitted by the grammar. MENACE is a violent verb that is an ATTACK only if a person follows.
    ATTACK = auto()
    MENACE = auto()


TARGETED_WEIGHT = 1.0
NO_INTENT_WEIGHT = 0.25
NEGATED_WEIGHT = 0.05
REPORTED_SPEECH_WEIGHT = 0.15

# English function words by role, plus the most common German, French and Spanish ones.
FUNCTION_WORDS = {
    TokenRole.LINK: """a an the am is are was were be being re s m to so such really very just all
        complete total absolute bunch of ever even bist ist sind ein eine es est un une eres una""",
    TokenRole.PERSON: """you your yours yourself u he him his she her they them their people everyone
        du dich dir ihr euch tu toi te vous usted ustedes""",
    TokenRole.INTENT: "will ll shall gonna going should must go deserve deserves werde vais voy",
    TokenRole.NEGATION: "not no never nobody neither nor t nicht nie kein keine pas jamais nunca",
    TokenRole.REPORT: """said says wrote writes called calls calling claimed shouted yelled quoted
        reported accused threatened sagte nannte dit traité dijo llamó""",
    TokenRole.QUOTE: '" “ ” „ « »',
}

# Common English insults by severity. Other languages are learned from labelled documents.
INSULTS = {
    1.0: """idiot idiots idiotic moron morons moronic imbecile imbeciles cretin cretins dimwit
        halfwit dumbass jackass asshole assholes bastard bastards bitch scum scumbag lowlife""",
    0.7: "stupid loser losers pathetic worthless disgusting brainless subhuman vermin jerk",
    0.4: "dumb fool fools clown clowns trash garbage filth ugly useless creep freak coward liar",
}
VIOLENT_VERBS = "kill murder stab shoot strangle hurt beat punch burn hang lynch destroy torture slaughter"

# These regexes behave the same in Python, Arrow and Spark. Text is split only on ASCII and
# typographic punctuation, so that words in any script stay intact.
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\xBF–—‘’“”„…]"
CLAUSE_END_PATTERN = r"[.!?;\n]+"

_TOKEN_RE = re.compile(f'[^{SEPARATOR_PATTERN[1:]}+|["“”„«»]')
_ROLE_BY_WORD = {
    word: role for role, words in FUNCTION_WORDS.items() for word in words.split()
}
_VIOLENT_VERB_SET = frozenset(VIOLENT_VERBS.split())


def _get_seed_insult_weights() -> dict[str, float]:
    return {word: weight for weight, words in INSULTS.items() for word in words.split()}


@dataclass(frozen=True)
class Lexicon:
    """Insults with weights from 0 to 1. `words` match exactly and `stems` match as prefixes."""

    words: Mapping[str, float] = field(default_factory=_get_seed_insult_weights)
    stems: Mapping[str, float] = field(default_factory=dict)

    @cached_property
    def _stem_lengths(self) -> set[int]:
        return set(map(len, self.stems))

    @cached_property
    def trigger(self) -> str:
        """A prefilter regex that matches every clause containing an insult or a violent verb."""
        word_pattern = "|".join(
            map(re.escape, sorted({*self.words, *_VIOLENT_VERB_SET}))
        )
        term_pattern = "|".join(
            [f"(?:{word_pattern})(?:[^a-z]|$)", *map(re.escape, sorted(self.stems))]
        )
        return f"(?:^|[^a-z])(?:{term_pattern})"

    def roles(self, word: str) -> dict[TokenRole, float]:
        """Return a word's weighted roles. Abusive words also get a role that lets paths skip them."""
        roles = {_ROLE_BY_WORD.get(word, TokenRole.OTHER): 1.0}
        stem_weights = (
            self.stems.get(word[:length], 0.0) for length in self._stem_lengths
        )
        if insult_weight := max([self.words.get(word, 0.0), *stem_weights]):
            roles = {TokenRole.LINK: 1.0, TokenRole.INSULT: insult_weight}
        if word in _VIOLENT_VERB_SET:
            roles[TokenRole.HARM] = 1.0
        return roles


def score_clause(clause: str, lexicon: Lexicon) -> float:
    """Return the weight of a lowercase clause: about 1 per strong, untargeted insult."""
    return grammar().total_weight(map(lexicon.roles, _TOKEN_RE.findall(clause)))


def find_abusive_clauses(
    texts: pa.Array, lexicon: Lexicon
) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Return the source text index, content and weight of each clause containing abusive words."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    candidate_indices = np.flatnonzero(
        pc.match_substring_regex(lowercased, lexicon.trigger)
    )
    clauses, bounds = unpack_lists(
        pc.split_pattern_regex(lowercased.take(candidate_indices), CLAUSE_END_PATTERN)
    )
    matched_indices = np.flatnonzero(pc.match_substring_regex(clauses, lexicon.trigger))
    clause_texts = clauses.take(matched_indices).to_pylist()
    weights = np.array(
        [score_clause(clause, lexicon) for clause in clause_texts], np.float64
    )
    return (
        candidate_indices[segment_ids(bounds)[matched_indices]],
        clause_texts,
        weights,
    )


@cache
def grammar() -> Transducer:
    """Compose the grammar's rules into a single transducer."""
    stages = [
        _build_transducer(_insult_rule, ["open", "picked"], finals=["picked"]),
        _build_transducer(_threat_rule, ["idle", "intent"]),
        _build_transducer(
            _target_rule,
            ["idle", "addressed", "awaiting"],
            finals=["idle", "addressed"],
        ),
        _build_transducer(_negation_rule, ["plain", "negated"]),
        _build_transducer(_reported_speech_rule, ["own", "reported", "quoted"]),
    ]
    return reduce(Transducer.compose, stages)


def _build_transducer(
    rule: Callable[[str, TokenRole], list[Arc]],
    states: list[str],
    finals: Iterable[str] = (),
) -> Transducer:
    arcs = {state: {role: rule(state, role) for role in TokenRole} for state in states}
    return Transducer(states[0], arcs, frozenset(finals or states))


def _insult_rule(state: str, role: TokenRole) -> list[Arc]:
    """Select exactly one abusive word per path, rewriting `INSULT` to `ATTACK`."""
    if role in (TokenRole.INSULT, TokenRole.HARM):
        output = TokenRole.ATTACK if role == TokenRole.INSULT else role
        return [Arc(output, "picked")] if state == "open" else []
    return [Arc(role, state)]


def _threat_rule(state: str, role: TokenRole) -> list[Arc]:
    """Downweight a violent verb unless it follows an intent word, as in "I will hurt"."""
    if role == TokenRole.HARM:
        return [
            Arc(
                TokenRole.MENACE, "idle", 1.0 if state == "intent" else NO_INTENT_WEIGHT
            )
        ]
    in_intent_scope = state == "intent" and role in (TokenRole.LINK, TokenRole.NEGATION)
    return [
        Arc(role, "intent" if role == TokenRole.INTENT or in_intent_scope else "idle")
    ]


def _target_rule(state: str, role: TokenRole) -> list[Arc]:
    """Upweight an attack just before or after a person. A threat must be followed by a person."""
    if role in (TokenRole.LINK, TokenRole.NEGATION):
        return [Arc(role, state)]
    if role == TokenRole.PERSON:
        return [Arc(role, "addressed")]
    if state == "awaiting":
        return []
    if role == TokenRole.MENACE:
        return [Arc(TokenRole.ATTACK, "awaiting", 1 + TARGETED_WEIGHT)]
    if role == TokenRole.ATTACK:
        return [
            Arc(role, "idle", 1 + TARGETED_WEIGHT * (state == "addressed")),
            Arc(role, "awaiting", TARGETED_WEIGHT),
        ]
    return [Arc(role, "idle")]


def _negation_rule(state: str, role: TokenRole) -> list[Arc]:
    """Downweight negated attacks.

    Negation scope extends across linking words: "not such a stupid idiot", "never going to hurt".
    """
    if role == TokenRole.NEGATION:
        return [Arc(role, "negated")]
    if role == TokenRole.ATTACK:
        return [Arc(role, "plain", NEGATED_WEIGHT if state == "negated" else 1.0)]
    return [Arc(role, state if role in (TokenRole.LINK, TokenRole.INTENT) else "plain")]


def _reported_speech_rule(state: str, role: TokenRole) -> list[Arc]:
    """Downweight attacks in reported speech: after a reporting verb or inside quotation marks."""
    if role == TokenRole.QUOTE:
        return [Arc(role, "own" if state == "quoted" else "quoted")]
    if role == TokenRole.REPORT and state == "own":
        return [Arc(role, "reported")]
    return [
        Arc(
            role,
            state,
            (
                REPORTED_SPEECH_WEIGHT
                if role == TokenRole.ATTACK and state != "own"
                else 1.0
            ),
        )
    ]
