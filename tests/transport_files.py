"""Reference writer and reader for SAS transport (XPORT) files, used to verify the library's reader."""

import struct
from fractions import Fraction


def build_header_record(record_type: str, digits: str = "0" * 30) -> bytes:
    return f"HEADER RECORD*******{record_type:8}HEADER RECORD!!!!!!!{digits}  ".encode()


def _pad_to_record_length(content: bytes) -> bytes:
    return content + b" " * (-len(content) % 80)


def encode_number(value: float | bytes | None) -> bytes:
    if isinstance(value, bytes):
        return value.ljust(8, b"\0")
    if not value:
        return (b"." if value is None else b"").ljust(8, b"\0")
    fraction, exponent = abs(Fraction(value)), 64
    while not Fraction(1, 16) <= fraction < 1:
        step = 1 if fraction >= 1 else -1
        fraction = fraction / Fraction(16) ** step
        exponent = exponent + step
    return bytes([exponent + 128 * (value < 0)]) + int(fraction * 2**56).to_bytes(7)


def decode_number(encoded: bytes) -> float | None:
    fraction = int.from_bytes(encoded[1:].ljust(7, b"\0"))
    if not fraction and encoded[0] in b"._ABCDEFGHIJKLMNOPQRSTUVWXYZ":
        return None
    return float(
        (-1) ** (encoded[0] >> 7)
        * Fraction(fraction, 2**56)
        * Fraction(16) ** (encoded[0] % 128 - 64)
    )


def build_transport_file(
    widths: dict[str, int], rows: list[list], texts: tuple[str, ...] = ()
) -> bytes:
    """Build a single-dataset file from variable names and widths; ``texts`` lists the character variables."""
    timestamp = b"01JAN20:00:00:00"
    descriptors, offset = b"", 0
    for number, (name, width) in enumerate(widths.items(), 1):
        prefix = struct.pack(
            ">hhhh8s",
            2 if name in texts else 1,
            0,
            width,
            number,
            name.ljust(8).encode(),
        )
        descriptors += (prefix.ljust(84) + struct.pack(">l", offset)).ljust(140, b"\0")
        offset += width
    observations = b"".join(
        (
            value.encode("latin-1").ljust(width)
            if name in texts
            else encode_number(value)[:width]
        )
        for row in rows
        for (name, width), value in zip(widths.items(), row, strict=True)
    )
    return b"".join(
        [
            build_header_record("LIBRARY"),
            b"SAS     SAS     SASLIB  9.4     Linux".ljust(64)
            + timestamp
            + timestamp.ljust(80),
            build_header_record("MEMBER", "000000000000000001600000000140"),
            build_header_record("DSCRPTR"),
            b"SAS     TEST    SASDATA 9.4     Linux".ljust(64)
            + timestamp
            + timestamp.ljust(80),
            build_header_record("NAMESTR", f"{len(widths):010d}".ljust(30, "0")),
            _pad_to_record_length(descriptors),
            build_header_record("OBS"),
            _pad_to_record_length(observations),
        ]
    )


def read_numeric_file(
    content: bytes, n_variables: int
) -> tuple[str, int | None, list[list]]:
    """Return a file's status, row width and observations, expecting ``n_variables`` numeric variables."""
    if not content.startswith(build_header_record("LIBRARY")[:48]):
        return "not_xport", None, []
    headers, obs_header, body = content.partition(build_header_record("OBS"))
    if (
        not obs_header
        or headers[614:618] != b"%04d" % n_variables
        or build_header_record("DSCRPTR") in body
    ):
        return "broken", None, []
    descriptors = [
        struct.unpack_from(">h2xh78xl", headers, 640 + 140 * index)
        for index in range(n_variables)
    ]
    row_bytes = sum(width for _, width, _ in descriptors)
    padding = body[len(body) // row_bytes * row_bytes :]
    if (
        len(padding) >= 80
        or padding.strip(b" ")
        or any(var_type != 1 for var_type, _, _ in descriptors)
    ):
        return "broken", None, []
    row_starts = range(0, len(body) - len(padding), row_bytes)
    rows = [
        [
            decode_number(body[start + offset :][:width])
            for _, width, offset in descriptors
        ]
        for start in row_starts
    ]
    return "sound", row_bytes, rows
