"""Edge-case rows to append to the input tables. All data, including the corrupt files, is synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import ods_of, xls_of, xlsx_of, build_zip

BASE_URL = "https://odd.example/pub/"
FTP_BASE_URL = "ftp://odd.example/pub/"

_EARLY = datetime(2025, 1, 1)
_LATE = datetime(2025, 9, 1)
_SHEET_ROWS = [
    ["ID", "Nome", None, "id"],
    [1, " Zé\nMaria ", True, datetime(2024, 2, 29, 8)],
    [],
    [0.1, None, None, None, "x"],
]
_EVENTS_CSV = (
    "ID_EVENTO;id_plano;DT_ATENDIMENTO;QT_DIAS;VL_TOTAL;CD_MUNICIPIO\r\n"
    " 007 ;9223372036854775808;29/02/2023;2147483648;-0,5;010010\r\n"
    "+1;-5;1582-10-10;3; ;12345\r\n"
    "2;  ;0000-01-01;1.0;1.234;São\r\n"
).encode("latin1")
_FILE_CONTENTS = {
    "ragged_X.csv": b'a,B,,b\r1\r\r"x""y"z,"2\r\n3",4,5,6\n,,,\n""\n5" pipe,\\,"open, to the end\n',
    "marks_X.csv": '\ufeff\ufeffa|"s;e;p"|ARQUIVO_ORIGEM\n\ufeff1|NULL|old\n'.encode(),
    "marked latin_X.csv": b"\xef\xbb\xbf\n\nn\xba\tRaz\xe3o Social\trazao_social\t###\n1\t - \t N/D2\tx\n2\tA\tB\t\n",
    "lineage only_Y.csv": b"grupo_mescla\nG\n",
    "numbers_Y.csv": b"big;mixed;flag;none\n9223372036854775808;9223372036854775808;TRUE;\n1;1e3;false;\n",
    "numbers_Z.csv": b"mixed;flag\n-0;1\n",
    "AC_202401_CONS.csv": _EVENTS_CSV,
    "header_X.csv": b"only;a;header",
    "open_X.csv": b'"never closed\n1\n',
    "blank_X.csv": b"\xef\xbb\xbf\r\n",
    "sheet_X.xlsx": xlsx_of(_SHEET_ROWS),
    "sheet_X.XLS": xls_of(_SHEET_ROWS, from_1904=True),
    "sheet_X.ods": ods_of(_SHEET_ROWS),
    "single.xlsx": xlsx_of([["a;b"], ["c;d"], [None, "cut"]]),
    "wrong_X.ods": xlsx_of(_SHEET_ROWS),
    "notes_X.txt": b"a;b\n1;2\n",
}


def _build_nested_zip(levels: int) -> bytes:
    return build_zip(
        (f"level{levels}.csv", "n\n1\n"),
        *([("in/deeper.zip", _build_nested_zip(levels - 1))] if levels else []),
    )


_ZIP_ARCHIVE = build_zip(
    ("dir/", ""),
    ("dir/a.csv", "k;VL_TOTAL\n1;2,50\n"),
    ("dir/a.csv", "k;VL_TOTAL\n2;N/D\n"),
    ("../up.csv", "k\n1\n"),
    ("/root.csv", "k\n1\n"),
    ("DICIONARIO/t.ods", ods_of(_SHEET_ROWS)),
    ("../Dicionário.zip", "x"),
    ("notes.txt", "checksum one"),
    ("bad.csv", "checksum two"),
    ("broken.ZIP", "no archive"),
    ("empty.zip", build_zip()),
    ("deep.zip", _build_nested_zip(21)),
).replace(b"checksum", b"mismatch")

_LONG_PATH = "folder/" * 700 + "n" * 300 + "_X.csv"
_LISTING_PAGES = {
    "": """<A class="href=no" HREF=a/>a<a href='x/y/'><a name=top><a href=" ./pack_DET.zip#top "><a href="gone/">
        <!-- <a href="hidden.csv"> --><script>"<a href='script.csv'>"</script><a href="/pub2/z.csv">
        <a href="ragged_X.csv?v=1&amp;t=2"><a href="ragged_X.csv"><a href="%2E%2E/escape.csv"><a href="b.csv/">
        <a href="http://odd.example/pub/plain/"><a href="//odd.example:1/pub/z.csv"><a href="b.csv"><a href>""",
    "a/": '<a href="/pub/"><a href="../ragged_X.csv"><a href="s_202311.csv"><a href="1202312_s_202402_202403.csv">',
    "b.csv/": f'<a href="s_202402.csv"><a href="{_LONG_PATH}">',
    "x/": '<a href="y/"><a href="unreached.csv">',
    "x/y/": '<a href="z/"><a href="/pub/loop/">',
    "x/y/z/": '<a href="/pub/sheet_X.XLS"><a href="/pub/marked%20latin_X.csv">',
    "loop/": '<a href="/pub/x/y/"><a href="/pub/blank_X.csv">',
    "a/no_slash": '<a href="never.csv">',
    "island/": '<a href="inner/">',
    "island/inner/": '<a href="/pub/island/"><a href="lost.csv">',
}


def _lines() -> list[tuple]:
    entries = [
        (1, "../odd", name, name, "")
        for name in (
            *_FILE_CONTENTS,
            "ragged_X.csv",
            "gone_X.csv",
            "lost.xls",
            "dicionário.csv",
        )
    ]
    entries += [(2, "../odd", "numbers_Z.csv", "alone.csv", None)]
    entries += [
        (3, "", "marks_X.csv", 'o,"dd\n.csv', group)
        for group in (" x/é\t", "X E", "007", "L" * 300, "?")
    ]
    versions = ("numbers_Y.csv", "v2.csv", "v3.csv", "v4.csv", "v5.ods")
    entries += [
        (4 + i, "versions", name, "same.csv", "V") for i, name in enumerate(versions)
    ]
    return [
        (
            -100 + i,
            run_id,
            dataset,
            f"/odd/{name}",
            name,
            name,
            BASE_URL + origin,
            origin,
            group,
            "arquivo_remoto",
        )
        for i, (run_id, dataset, name, origin, group) in enumerate(entries)
    ]


def _build_catalog_rows() -> list[tuple]:
    data_urls = [
        BASE_URL,
        BASE_URL[:-1],
        f"{BASE_URL}x/y",
        f"{BASE_URL}pack_DET.zip#part",
        f"{BASE_URL}single.xlsx",
        f"{BASE_URL}wrong_X.ods",
        FTP_BASE_URL[:-1],
    ]
    data_urls += [
        f"{BASE_URL}dicion%C3%A1rio.zip",
        f"{BASE_URL}a+b%zz%E9%ED%A0%80.CSV?x=a.zip",
        f" {BASE_URL}",
        "",
        None,
        "HTTP:",
        "ftp:///.csv",
    ]
    data_urls += [f"{BASE_URL}island/?sorted", f"{BASE_URL}island//"]
    rows = [("../odd", "data", url, None, "Ǆ ﬁ e\u0301 ½ ß_") for url in data_urls]
    rows += [
        ("mensalidades", "data", f"{BASE_URL}premiums.csv", None, "---"),
        ("unused", "other", BASE_URL, None, None),
    ]
    dictionary_names = (None, "../d.csv", "../d.csv", "")
    rows += [
        ("../odd", "dictionary", f"{BASE_URL}dicionario.csv#x", name, "")
        for name in dictionary_names
    ]
    return [(-i, *row) for i, row in enumerate(rows, 1)]


def _build_stay_row(
    stay_id: int, admitted_on: date | None, published_at: datetime, days: int | None = 2
) -> tuple:
    return (
        stay_id,
        -1,
        -1,
        "ZZ",
        "1",
        " ",
        "f ",
        admitted_on,
        days,
        None,
        None,
        "odd",
        published_at,
    )


def _build_item_row(
    stay_id: int | None, month: date | None, code: str | None, amount: str | None
) -> tuple:
    return (
        stay_id,
        month and "ZZ",
        month,
        "zz",
        code,
        0 if amount is None else 3,
        amount and Decimal(amount),
        None,
        "odd",
        _LATE,
    )


def build_edge_case_rows() -> dict[str, list[tuple]]:
    january = date(2023, 1, 1)
    march = date(2023, 3, 1)
    remote_files = _FILE_CONTENTS | {
        "pack_DET.zip": _ZIP_ARCHIVE,
        "ragged_X.csv?v=1&t=2": b"a\nquery\n",
        "%2E%2E/escape.csv": b"a\nescape\n",
        "marked%20latin_X.csv": _FILE_CONTENTS["marked latin_X.csv"],
        "b.csv": b"a\nfile\n",
        "b.csv/s_202402.csv": b"",
        f"b.csv/{_LONG_PATH}": b"a\nlong\n",
        "dicionario.csv": b"VARIAVEL\n BIG \nabsent\n \n",
        "premiums.csv": b"faixa_etaria;vl_mensalidade\n ;0\n odd;1,5\nodd ;2.25\nodd;-3\n",
    }
    staged_files = _FILE_CONTENTS | {
        "lost.xls": None,
        "a/manifesto_arquivos.csv": b'ORIGEM_TIPO,x;y;z,grupo_mescla_padrao\n t,," 004\t"\n,\n',
    }
    staged_files["b/manifesto_arquivos.csv"] = b"caminho_local\r\n"
    later_versions = {
        "v2.csv": _FILE_CONTENTS["numbers_Y.csv"],
        "v3.csv": b"flag,big,mixed\nfalse,1,1e3\nfalse,1,1e3\n",
    }
    later_versions |= {"v4.csv": _FILE_CONTENTS["numbers_Y.csv"], "v5.ods": b"damaged"}
    date_ranges = [
        (None, None),
        (january, march),
        (date(2023, 2, 1), None),
        (march, january),
        (march, march),
        (None, january),
    ]
    return {
        "catalog_sources": _build_catalog_rows(),
        "listing_pages": [
            (BASE_URL + path, 200, html) for path, html in _LISTING_PAGES.items()
        ]
        + [("http://odd.example/pub/plain/", 200, '<a href="p.csv">')],
        "ftp_entries": [
            (FTP_BASE_URL, "a b", None, True),
            (FTP_BASE_URL, "a b", None, True),
            (FTP_BASE_URL, "..", "dir", True),
            (FTP_BASE_URL, "link", "link", True),
            (FTP_BASE_URL, "two/steps", "dir", True),
            (f"{FTP_BASE_URL}a b/", "100% é.CSV", None, False),
            (f"{FTP_BASE_URL}a b", "never.csv", "file", False),
            (f"{FTP_BASE_URL}link/", "no.csv", "file", False),
            (f"{FTP_BASE_URL}two/steps/", "yes.csv", "file", False),
        ],
        "remote_files": [
            (
                BASE_URL + name,
                200,
                _LATE if "sheet" in name or "wrong" in name else _EARLY,
                body,
            )
            for name, body in remote_files.items()
        ],
        "manifest_rows": _lines(),
        "staged_files": [
            (f"/odd/{name}", _EARLY, content) for name, content in staged_files.items()
        ]
        + [
            (f"/odd/{name}", datetime(2025, 2, 1 + i // 2), content)
            for i, (name, content) in enumerate(later_versions.items(), 1)
        ],
        "hospital_stays": [
            _build_stay_row(-1, january, _EARLY),
            _build_stay_row(-1, march, _LATE, None),
            _build_stay_row(-1, march, _LATE, None),
            _build_stay_row(-2, None, _EARLY, -4),
            _build_stay_row(-5, date(2022, 12, 31), _EARLY),
            (-3, *[None] * 10, "odd", _EARLY),
        ],
        "stay_items": [
            _build_item_row(-1, march, "b", "5.00"),
            _build_item_row(-1, march, "a", "2.50"),
            _build_item_row(-1, march, "a", "2.50"),
            _build_item_row(-1, march, None, "99.00"),
            _build_item_row(-2, march, "c", None),
            _build_item_row(-3, date(2023, 3, 15), "d", "9999999999.99"),
            _build_item_row(None, None, "a", "-1.00"),
            _build_item_row(-9, march, "e", "-1.00"),
        ],
        "procedure_terms": [
            ("a", "zz", "open", None, None),
            ("a", "zz", "second", march, march),
            ("a", "zz", "first", march, None),
            ("b", "zz", None, march, None),
            ("b", "zz", "expired", None, january),
        ],
        "plan_providers": [
            (-1, -1, (i + 1) // 2, None, "ZZ", str(i % 3), *date_range)
            for i, date_range in enumerate(date_ranges)
        ]
        + [(-1, -1, None, "x", "ZZ", "1", None, None), (None,) * 8],
        "operator_months": [
            (-1, january, None, None, 5, 1, 1, _EARLY),
            (-1, january, None, None, 0, 0, 0, _LATE),
            (-1, date(2023, 2, 1), None, None, None, None, None, _LATE),
            (-1, date(2023, 2, 28), None, None, 2**31 - 1, 3, None, _LATE),
            (-1, date(2023, 3, 31), None, None, 7, -1, 2, _LATE),
            (-1, date(2024, 1, 1), None, None, 7, 2, 2, _LATE),
        ],
        "price_adjustments": [
            (
                -1,
                -1,
                None,
                date(2024, 2, 29),
                date(2024, 3, 31),
                Decimal("-0.50"),
                3,
                ' "a",\\"\r\nb\rc\\',
            ),
            (
                -1,
                -1,
                None,
                date(2023, 12, 1),
                date(2024, 4, 1),
                Decimal("0.00"),
                0,
                "NULL",
            ),
            (
                -1,
                -1,
                None,
                date(2023, 12, 1),
                date(2024, 4, 1),
                Decimal("0.00"),
                0,
                "NULL",
            ),
            (-2, None, None, None, None, None, None, ""),
            (-3, None, None, None, None, None, None, '""'),
            (-4, None, None, None, None, None, None, "lone\rreturn\t"),
            (-5, None, None, None, None, None, None, '\0"\0'),
        ],
    }


def write_with_edge_case_rows(data_dir: Path, output_dir: Path) -> None:
    for name, rows in build_edge_case_rows().items():
        base_table = pq.read_table(data_dir / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            [dict(zip(base_table.column_names, row, strict=True)) for row in rows],
            base_table.schema,
        )
        pq.write_table(
            pa.concat_tables([base_table, edge_case_table]),
            output_dir / f"{name}.parquet",
        )
