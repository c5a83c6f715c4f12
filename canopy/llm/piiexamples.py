"""Made-up personal data in disguise, and look-alikes, to learn the difference from.

Everything here is invented.  People hide contact data from simple searches
(``name [at] host [dot] org``, ``10[.]0[.]0[.]7``, a phone number without its
country code, a card number with unusual separators or a typing error), and
plenty of harmless text has the same form (versions, order numbers, handles).
"""

from __future__ import annotations

from random import Random

CUES = {
    "email": ["mail me at ", "contact: ", "write to ", "e-mail ", "from: "],
    "ip": ["host ", "server ", "address ", "ping ", "logged in from "],
    "card": ["card ", "visa ", "pay with ", "credit card no. ", "mastercard: "],
    "phone": ["call ", "phone ", "tel. ", "mobile: ", "fax "],
}
OTHER_CUES = ["order ", "invoice ", "version ", "serial ", "ref ", "isbn ", "section ", "build ", "part no. ", "id "]
_SYLLABLES = "an ber co del en fa gi ha in jo ka lu me no or pa qui re sol tu un ver wo xi ya zen".split()


def _word(rng: Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))


def _digits(rng: Random, count: int) -> str:
    return "".join(rng.choices("0123456789", k=count))


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _card(rng: Random) -> str:
    body = rng.choice("3456") + _digits(rng, 14)
    return next(body + d for d in "0123456789" if _passes_luhn(body + d))


def _dots(rng: Random, parts: list[str]) -> str:
    return rng.choice(["[.]", "(.)", "[dot]", "(dot)", " [dot] ", " (dot) "]).join(parts)


def _hidden(rng: Random, kind: str) -> tuple[str, bool]:
    """A disguised item, and whether only the words before it give it away."""
    if kind == "email":
        at = rng.choice(["@", "[at]", "(at)", " [at] ", " (at) "])
        host = [_word(rng), rng.choice(["com", "org", "net", "de", "fr", "io"])]
        return f"{_word(rng)}{rng.choice(['', '.', '_'])}{_word(rng)}{at}" + (
            _dots(rng, host) if at == "@" or rng.random() < 0.6 else ".".join(host)
        ), False
    if kind == "ip":
        return _dots(rng, [str(rng.randint(0, 255)) for _ in range(4)]), False
    if kind == "card":
        number = _card(rng)
        if rng.random() < 0.5:
            i = rng.randrange(16)
            return number[:i] + str((int(number[i]) + rng.randint(1, 9)) % 10) + number[i + 1 :], True
        return rng.choice([".", "/", "_", "  ", " - "]).join(number[i : i + 4] for i in range(0, 16, 4)), False
    area, first, last = str(rng.randint(201, 989)), _digits(rng, 3), _digits(rng, 4)
    return rng.choice([f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area}.{first}.{last}", f"{area} {first} {last}"]), False


def _alike(rng: Random, kind: str) -> str:
    """Something harmless that has the form of a disguised item."""
    if kind == "email":
        return f"{_word(rng)}@{rng.choice([_word(rng), _digits(rng, 4), _word(rng) + '.' + _digits(rng, 2)])}"
    if kind == "ip":
        return _dots(rng, [str(rng.choice([rng.randint(256, 999), rng.randint(0, 99)])) for _ in range(3)] + [str(rng.randint(256, 999))])
    if kind == "card":
        digits = _digits(rng, rng.choice([12, 13, 14, 16, 16, 18]))
        return digits if rng.random() < 0.7 else ".".join(_digits(rng, 4) for _ in range(4))
    return f"{rng.choice([_digits(rng, 2), _digits(rng, 4)])}-{_digits(rng, 4)}-{_digits(rng, 4)}"


def made_up_examples(count: int, seed: int = 1) -> list[tuple[str, str, float]]:
    """(text, kind, 1.0 or 0.0) of ``count`` short texts with one item each; the same for the same seed."""
    rng = Random(seed)
    rows = []
    for i in range(count):
        kind, label = list(CUES)[i % 4], float(i // 4 % 2)
        if label:
            item, needs_cue = _hidden(rng, kind)
            cue = rng.choice(CUES[kind]) if needs_cue or rng.random() < 0.5 else ""
        elif rng.random() < 0.3 and kind in ("card", "phone"):
            # The very form of a disguised item, but announced as something else.
            item, cue = _hidden(rng, "phone")[0] if kind == "phone" else _digits(rng, 16), rng.choice(OTHER_CUES)
        else:
            item, cue = _alike(rng, kind), rng.choice([*OTHER_CUES, "", "", "", "", ""])
        before, after = (" ".join(_word(rng) for _ in range(rng.randint(1, 4))) for _ in range(2))
        rows.append((f"{before} {cue}{item}{rng.choice([' ', ', ', '. '])}{after}", kind, label))
    return rows
