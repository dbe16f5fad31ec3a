"""Standard labels on Turkish listing pages, used as defaults when a data directory has no lookup tables."""

# Room label -> (bedrooms, living rooms).
ROOM_LAYOUTS = {
    "Stüdyo (1+0)": (1, 0),
    "1+1": (1, 1),
    "1.5+1": (1.5, 1),
    "2+0": (2, 0),
    "2+1": (2, 1),
    "2+2": (2, 2),
    "2.5+1": (2.5, 1),
    "3+1": (3, 1),
    "3+2": (3, 2),
    "3.5+1": (3.5, 1),
    "4+1": (4, 1),
    "4+2": (4, 2),
    "5+1": (5, 1),
    "5+2": (5, 2),
    "6+1": (6, 1),
}

# Heating label -> heating group.
HEATING_GROUPS = {
    "Kombi (Doğalgaz)": "Doğalgaz",
    "Doğalgaz Sobası": "Doğalgaz",
    "Merkezi": "Merkezi Sistem",
    "Merkezi (Pay Ölçer)": "Merkezi Sistem",
    "Kat Kaloriferi": "Merkezi Sistem",
    "Fancoil Ünitesi": "Merkezi Sistem",
    "Yerden Isıtma": "Yerden Isıtma",
    "Soba": "Soba",
    "Kombi (Elektrik)": "Elektrik / Klima",
    "Klima": "Elektrik / Klima",
    "Yok": "Yok",
}

# Ordinal field -> code -> labels. Numbered floors need no entry.
ORDINAL_LABELS = {
    "bina_yasi": {
        0: ("0", "1", "2", "3", "4", "5"),
        1: ("6-10 arası",),
        2: ("11-15 arası",),
        3: ("16-20 arası",),
        4: ("21-25 arası",),
        5: ("26-30 arası",),
        6: ("31 ve üzeri",),
    },
    "bulundugu_kat": {
        0: ("Bodrum Kat", "Giriş Altı Kot 1", "Giriş Altı Kot 2", "Giriş Altı Kot 3"),
        1: ("Yüksek Giriş", "Bahçe Katı", "Giriş Katı", "Zemin Kat", "Müstakil"),
        9: ("Çatı Katı",),
    },
    "kat_sayisi": {6: ("30 ve üzeri",)},
}

# Request form labels for each ordinal field, in code order starting from 0.
_FLOOR_BANDS = ("1–5", "6–10", "11–15", "16–20", "21–25", "26–29", "30+")
FORM_LABELS = {
    "bina_yasi": [
        f"{band} yıl"
        for band in ("0–5", "6–10", "11–15", "16–20", "21–25", "26–30", "31+")
    ],
    "kat_sayisi": [f"{band} kat" for band in _FLOOR_BANDS],
    "bulundugu_kat": [
        "Bodrum Kat",
        "Zemin Kat",
        *(f"{band}. kat" for band in _FLOOR_BANDS),
        "Çatı Katı",
    ],
}

STANDARD_TABLES = {
    "room_layouts": [
        (label, *counts, sum(counts)) for label, counts in ROOM_LAYOUTS.items()
    ],
    "heating_groups": list(HEATING_GROUPS.items()),
    "ordinal_codes": [
        (field, label, code)
        for field, codes in ORDINAL_LABELS.items()
        for code, labels in codes.items()
        for label in labels
    ],
}
