"""Dataset specs: which workbook sheet feeds which clean dataset, and how.

A spec names the workbook file, the sheet inside it, the 0-based header
row (blank rows count), the header -> output column mapping in output order,
and which columns are forced to text. The six presets describe the published
medicine lists this library was built for; any other list is one more spec.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# White space trimmed from text values and header names: the code points that
# Python's str.strip() removes (U+0009-000D, U+001C-0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000).
# U+200B and U+FEFF are deliberately not in the set.
WS = "".join(
    chr(c)
    for c in (
        list(range(0x09, 0x0E))
        + list(range(0x1C, 0x21))
        + [0x85, 0xA0, 0x1680]
        + list(range(0x2000, 0x200B))
        + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    )
)

# Cell texts read as missing values (the pandas read_excel defaults), matched
# exactly and case-sensitively before any trimming.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


@dataclass(frozen=True)
class DatasetSpec:
    """How one clean dataset is read from one workbook sheet."""

    name: str
    workbook: str
    sheet: str
    header_row: int
    columns: tuple[tuple[str, str], ...]
    forced_text: frozenset[str] = field(default_factory=frozenset)
    output_name: str = ""

    @property
    def headers(self) -> list[str]:
        return [h for h, _ in self.columns]

    @property
    def output_columns(self) -> list[str]:
        return [c for _, c in self.columns]

    def is_forced(self, column: str) -> bool:
        return column in self.forced_text


def _all(cols):
    return frozenset(c for _, c in cols)


_PRICE_COLS = (
    ("İLAÇ ADI", "ilac_adi"),
    ("FİRMA ADI", "firma_adi"),
    ("GERÇEK KAYNAK FİYAT", "gercek_kaynak_fiyat"),
)
_LICENSED_COLS = (
    ("BARKOD", "barkod"),
    ("ÜRÜN ADI", "urun_adi"),
    ("ETKİN MADDE", "etkin_madde"),
    ("ATC KODU", "atc_kodu"),
    ("RUHSAT SAHİBİ FİRMA", "ruhsat_sahibi_firma"),
    ("RUHSAT NUMARASI", "ruhsat_no"),
    ("RUHSAT TARİHİ", "ruhsat_tarihi"),
)
_INGREDIENT_COLS = (
    ("ETKİN MADDE", "etkin_madde_adi"),
    ("KODU", "basvuru_dosyasi_sayisi"),
)
_ERECETE_COLS = (
    ("İLAÇ ADI", "urun_adi"),
    ("BARKOD", "barkod"),
    ("ATC KODU", "atc_kodu"),
    ("ATC ADI", "atc_adi"),
    ("FİRMA ADI", "firma_adi"),
    ("REÇETE TÜRÜ", "recete_turu"),
)
_ABROAD_COLS = (
    ("ETKİN MADDE ADI", "etkin_madde"),
    ("HASTALIK/TANI", "hastalik_tani"),
    ("KISITLAMA", "kisitlama"),
)

# The six published lists: workbook file, sheet name, header row, mapping.
PRESETS: tuple[DatasetSpec, ...] = (
    DatasetSpec(
        "prices",
        "ilac_fiyat_listesi.xlsx",
        "REFERANS BAZLI İLAÇ LİSTESİ",
        1,
        _PRICE_COLS,
        _all(_PRICE_COLS),
        "ilac_fiyatlari",
    ),
    DatasetSpec(
        "licensed_products",
        "ruhsatli_ilaclar_listesi.xlsx",
        "RUHSATLI ÜRÜNLER LİSTESİ",
        5,
        _LICENSED_COLS,
        frozenset({"barkod", "ruhsat_no"}),
        "ruhsatli_urunler",
    ),
    DatasetSpec(
        "active_ingredients",
        "etkin_madde_listesi.xlsx",
        "Sheet1",
        5,
        _INGREDIENT_COLS,
        frozenset(),
        "etkin_maddeler",
    ),
    DatasetSpec(
        "active_erecete",
        "skrs_erecete_listesi.xlsx",
        "AKTİF ÜRÜNLER LİSTESİ",
        2,
        _ERECETE_COLS,
        frozenset({"barkod"}),
        "skrs_aktif_urunler",
    ),
    DatasetSpec(
        "inactive_erecete",
        "skrs_erecete_listesi.xlsx",
        "PASİF ÜRÜNLER LİSTESİ",
        2,
        _ERECETE_COLS,
        frozenset({"barkod"}),
        "skrs_pasif_urunler",
    ),
    DatasetSpec(
        "abroad_ingredients",
        "yurtdisi_etkin_madde_listesi.xlsx",
        "YD-ETKIN MADDE LISTESI",
        1,
        _ABROAD_COLS,
        frozenset(),
        "yurtdisi_etkin_maddeler",
    ),
)

PRESETS_BY_NAME = {s.name: s for s in PRESETS}


def preset(name: str) -> DatasetSpec:
    return PRESETS_BY_NAME[name]


def expected_sheets(specs=PRESETS) -> dict[str, list[str]]:
    """Workbook file name -> sheet names the specs read from it."""
    out: dict[str, list[str]] = {}
    for s in specs:
        out.setdefault(s.workbook, [])
        if s.sheet not in out[s.workbook]:
            out[s.workbook].append(s.sheet)
    return out
