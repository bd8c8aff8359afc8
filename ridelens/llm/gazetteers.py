"""Known values that tell personal data from other text of the same form."""

from __future__ import annotations

from ipaddress import IPv4Address, IPv4Network

# Generic and frequent country domains.
TOP_DOMAINS = set(
    "com org net edu gov mil int info biz name pro io ai app dev cloud online shop site store tech xyz "
    "ar at au be bg br ca ch cl cn co cz de dk ee es eu fi fr gr hk hr hu id ie il in is it jp ke kr lt lu lv "
    "me mx my ng nl no nz pe ph pl pt ro rs ru se sg si sk th tr tv tw ua uk us vn za".split()
)

# Mailbox providers, by the name before their domain's ending.
MAIL_PROVIDERS = set("aol fastmail free gmail gmx googlemail hotmail icloud libero live mail msn orange outlook proton protonmail web yahoo yandex zoho".split())

# First and last leading digits of the card networks' numbers, and the lengths they use.
CARD_RANGES = [
    ("4", "4", (13, 16, 19)),
    ("51", "55", (16,)),
    ("2221", "2720", (16,)),
    ("34", "34", (15,)),
    ("37", "37", (15,)),
    ("300", "305", (14,)),
    ("36", "36", (14,)),
    ("38", "39", (14,)),
    ("3528", "3589", (16, 17, 18, 19)),
    ("6011", "6011", (16, 19)),
    ("644", "659", (16, 19)),
    ("62", "62", (16, 17, 18, 19)),
    ("50", "50", (13, 14, 15, 16, 17, 18, 19)),
    ("56", "58", (13, 14, 15, 16, 17, 18, 19)),
]

# Networks whose addresses belong to nobody: local, documentation, multicast and unused ones.
RESERVED_NETWORKS = [
    IPv4Network(n)
    for n in ("0.0.0.0/8", "127.0.0.0/8", "169.254.0.0/16", "192.0.2.0/24", "198.51.100.0/24", "203.0.113.0/24", "224.0.0.0/3")
]

# Country calling codes of one and two digits; all others have three.
SHORT_CALLING_CODES = set(
    "1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split()
)
LONG_CALLING_ZONES = ("21", "22", "23", "24", "25", "26", "29", "35", "37", "38", "42", "50", "59", "67", "68", "69", "85", "88", "96", "97", "99")


def known_mail_host(labels: list[str]) -> bool:
    """Whether a host name, given as its parts, ends in a known domain or names a provider."""
    labels = [part.lower() for part in labels]
    return labels[-1] in TOP_DOMAINS or any(part in MAIL_PROVIDERS for part in labels)


def known_card_number(digits: str) -> bool:
    """Whether a card network issues numbers of this start and length."""
    return any(low <= digits[: len(low)] <= high and len(digits) in lengths for low, high, lengths in CARD_RANGES)


def public_address(parts: list[int]) -> bool:
    """Whether an address can be somebody's; four small numbers are rather a version."""
    if max(parts) > 255 or max(parts) < 30:
        return False
    address = IPv4Address(bytes(parts))
    return not any(address in network for network in RESERVED_NETWORKS)


def known_phone_number(digits: str) -> bool:
    """Whether ten digits follow the North American plan, or digits after 00 a calling code."""
    if digits.startswith("00"):
        rest = digits[2:]
        return rest[:1] in SHORT_CALLING_CODES or rest[:2] in SHORT_CALLING_CODES or rest.startswith(LONG_CALLING_ZONES)
    area, exchange = digits[:3], digits[3:6]
    # Area and exchange codes start with 2 to 9; those ending in 11 are services.
    return len(digits) == 10 and min(area[0], exchange[0]) > "1" and "11" not in (area[1:], exchange[1:])
