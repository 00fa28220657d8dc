"""Published record layouts and code tables of the redistricting files.

Positions follow the Census Bureau's technical documentation of the 2000 and
2010 geographic header (fixed width, 1-based ``start`` and ``width``) and the
2020 geographic header (pipe-delimited, 1-based field number). Count segments
are a five-field link prefix followed by table cells in published order.
"""

from __future__ import annotations

import re

YEARS = (2000, 2010, 2020)

# Record length of the fixed-width geographic header per year.
GEO_RECORD_LENGTH = {2000: 400, 2010: 500}
# Number of pipe-separated fields of the 2020 geographic header.
GEO_FIELDS_2020 = 97

# Geographic header fields kept by the readers: name -> (2000 start, width),
# (2010 start, width), 2020 field number. None means the year lacks the field.
GEO_FIELDS = {
    "FILEID": ((1, 6), (1, 6), 1),
    "STUSAB": ((7, 2), (7, 2), 2),
    "SUMLEV": ((9, 3), (9, 3), 3),
    "GEOCOMP": ((12, 2), (12, 2), 5),
    "LOGRECNO": ((19, 7), (19, 7), 8),
    "REGION": ((26, 1), (26, 1), 11),
    "DIVISION": ((27, 1), (27, 1), 12),
    "STATE": ((30, 2), (28, 2), 13),
    "COUNTY": ((32, 3), (30, 3), 15),
    "PLACE": ((46, 5), (46, 5), 30),
    "TRACT": ((56, 6), (55, 6), 33),
    "BLKGRP": ((62, 1), (61, 1), 34),
    "BLOCK": ((63, 4), (62, 4), 35),
    "CONCIT": ((69, 5), (68, 5), 27),
    "CBSA": (None, (113, 5), 50),
    "METDIV": (None, (120, 5), 53),
    "CSA": (None, (125, 3), 52),
    "MEMI": (None, (476, 1), 51),
    "UA": ((128, 5), (145, 5), 60),
    "UATYPE": ((135, 1), (152, 1), 61),
    "UR": ((136, 1), (153, 1), 62),
    # Congressional district: CD106 in 2000, CD in 2010, CD116 in 2020.
    "CD": ((137, 2), (154, 2), 63),
    "VTD": ((151, 6), (162, 6), 78),
    "AREALAND": ((173, 14), (199, 14), 85),
    "AREAWATR": ((187, 14), (213, 14), 86),
    "NAME": ((201, 90), (227, 90), 88),
    "POP100": ((293, 9), (319, 9), 91),
    "HU100": (None, (328, 9), 92),
}

# The published geographic header of each census, whole and in record order:
# name:width of the fixed-width fields, then the names of the 2020 fields.
GEO_LAYOUT_2000 = """
FILEID:6 STUSAB:2 SUMLEV:3 GEOCOMP:2 CHARITER:3 CIFSN:2 LOGRECNO:7 REGION:1 DIVISION:1 STATECE:2 STATE:2
COUNTY:3 COUNTYSC:2 COUSUB:5 COUSUBCC:2 COUSUBSC:2 PLACE:5 PLACECC:2 PLACEDC:1 PLACESC:2 TRACT:6 BLKGRP:1
BLOCK:4 IUC:2 CONCIT:5 CONCITCC:2 CONCITSC:2 AIANHH:4 AIANHHFP:5 AIANHHCC:2 AIHHTLI:1 AITSCE:3 AITS:5 AITSCC:2
ANRC:5 ANRCCC:2 MSACMSA:4 MASC:2 CMSA:2 MACCI:1 PMSA:4 NECMA:4 NECMACCI:1 NECMASC:2 EXI:1 UA:5 UASC:2 UATYPE:1
UR:1 CD106:2 CD108:2 CD109:2 CD110:2 SLDU:3 SLDL:3 VTD:6 VTDI:1 ZCTA3:3 ZCTA5:5 SUBMCD:5 SUBMCDCC:2
AREALAND:14 AREAWATR:14 NAME:90 FUNCSTAT:1 GCUNI:1 POP100:9 RES:9 INTPTLAT:9 INTPTLON:10 LSADC:2 PARTFLAG:1
SDELM:5 SDSEC:5 SDUNI:5 TAZ:6 UGA:5 PUMA5:5 PUMA1:5 RESERVED:32
""".split()
GEO_LAYOUT_2010 = """
FILEID:6 STUSAB:2 SUMLEV:3 GEOCOMP:2 CHARITER:3 CIFSN:2 LOGRECNO:7 REGION:1 DIVISION:1 STATE:2 COUNTY:3
COUNTYCC:2 COUNTYSC:2 COUSUB:5 COUSUBCC:2 COUSUBSC:2 PLACE:5 PLACECC:2 PLACESC:2 TRACT:6 BLKGRP:1 BLOCK:4
IUC:2 CONCIT:5 CONCITCC:2 CONCITSC:2 AIANHH:4 AIANHHFP:5 AIANHHCC:2 AIHHTLI:1 AITSCE:3 AITS:5 AITSCC:2
TTRACT:6 TBLKGRP:1 ANRC:5 ANRCCC:2 CBSA:5 CBSASC:2 METDIV:5 CSA:3 NECTA:5 NECTASC:2 NECTADIV:5 CNECTA:3
CBSAPCI:1 NECTAPCI:1 UA:5 UASC:2 UATYPE:1 UR:1 CD:2 SLDU:3 SLDL:3 VTD:6 VTDI:1 RESERVE2:3 ZCTA5:5 SUBMCD:5
SUBMCDCC:2 SDELM:5 SDSEC:5 SDUNI:5 AREALAND:14 AREAWATR:14 NAME:90 FUNCSTAT:1 GCUNI:1 POP100:9 HU100:9
INTPTLAT:11 INTPTLON:12 LSADC:2 PARTFLAG:1 RESERVE3:6 UGA:5 STATENS:8 COUNTYNS:8 COUSUBNS:8 PLACENS:8
CONCITNS:8 AIANHHNS:8 AITSNS:8 ANRCNS:8 SUBMCDNS:8 CD113:2 CD114:2 CD115:2 SLDU2:3 SLDU3:3 SLDU4:3 SLDL2:3
SLDL3:3 SLDL4:3 AIANHHSC:2 CSASC:2 CNECTASC:2 MEMI:1 NMEMI:1 PUMA:5 RESERVED:18
""".split()
GEO_LAYOUT_2020 = """
FILEID STUSAB SUMLEV GEOVAR GEOCOMP CHARITER CIFSN LOGRECNO GEOID GEOCODE REGION DIVISION STATE STATENS COUNTY
COUNTYCC COUNTYNS COUSUB COUSUBCC COUSUBNS SUBMCD SUBMCDCC SUBMCDNS ESTATE ESTATECC ESTATENS CONCIT CONCITCC
CONCITNS PLACE PLACECC PLACENS TRACT BLKGRP BLOCK AIANHH AIHHTLI AIANHHFP AIANHHCC AIANHHNS AITS AITSFP AITSCC
AITSNS TTRACT TBLKGRP ANRC ANRCCC ANRCNS CBSA MEMI CSA METDIV NECTA NMEMI CNECTA NECTADIV CBSAPCI NECTAPCI UA
UATYPE UR CD116 CD118 CD119 CD120 CD121 SLDU18 SLDU22 SLDU24 SLDU26 SLDU28 SLDL18 SLDL22 SLDL24 SLDL26 SLDL28
VTD VTDI ZCTA SDELM SDSEC SDUNI PUMA AREALAND AREAWATR BASENAME NAME FUNCSTAT GCUNI POP100 HU100 INTPTLAT
INTPTLON LSADC PARTFLAG UGA
""".split()


def fixed_positions(layout: list[str]) -> dict[str, tuple[int, int]]:
    """(1-based start, width) of every field of a fixed-width layout."""
    found, start = {}, 1
    for name, width in (entry.split(":") for entry in layout):
        found[name] = (start, int(width))
        start += int(width)
    return found


def published_geo_fields() -> dict[str, tuple]:
    """Every published field in the form of ``GEO_FIELDS``, whose own entries come first."""
    in_2000, in_2010 = fixed_positions(GEO_LAYOUT_2000), fixed_positions(GEO_LAYOUT_2010)
    in_2020 = {name: i for i, name in enumerate(GEO_LAYOUT_2020, 1)}
    names = [*GEO_FIELDS, *in_2000, *in_2010, *in_2020]
    return {n: GEO_FIELDS.get(n) or (in_2000.get(n), in_2010.get(n), in_2020.get(n)) for n in names}


ALL_GEO_FIELDS = published_geo_fields()

# Geographic fields read as whole numbers; everything else stays text.
GEO_NUMERIC = ("LOGRECNO", "AREALAND", "AREAWATR", "POP100", "HU100")

# Link fields that open every count segment record.
SEGMENT_LINK_FIELDS = ("FILEID", "STUSAB", "CHARITER", "CIFSN", "LOGRECNO")

# Tables of each count segment: (table prefix, number of cells).
SEGMENT_TABLES = {
    1: (("P001", 71), ("P002", 73)),
    2: (("P003", 71), ("P004", 73), ("H001", 3)),
    3: (("P005", 10),),
}


def segment_cells(segment: int, year: int) -> list[str]:
    """Cell names of one segment in record order; 2000 segment 2 has no H001."""
    names = []
    for prefix, count in SEGMENT_TABLES[segment]:
        if year == 2000 and prefix == "H001":
            continue
        names.extend(f"{prefix}{i:04d}" for i in range(1, count + 1))
    return names


def segment_field_count(segment: int, year: int) -> int:
    return len(SEGMENT_LINK_FIELDS) + len(segment_cells(segment, year))


def all_cell_names() -> list[str]:
    """Every count cell of the three segments, in segment order."""
    return segment_cells(1, 2020) + segment_cells(2, 2020) + segment_cells(3, 2020)


# File names: '<stusab>geo<year>.pl' and '<stusab>0000<segment><year>.pl'.
GEO_FILE_PATTERN = r"^([a-z]{2})geo(\d{4})\.pl$"
SEGMENT_FILE_PATTERN = r"^([a-z]{2})0000(\d)(\d{4})\.pl$"
# The census year is the four digits before '.pl'.
FILE_YEAR_PATTERN = r"(\d{4})\.pl$"

CELL_NAME = re.compile(r"^[PH]\d{7}$")

# Summary levels used by the analyses.
LEVEL_STATE = "040"
LEVEL_COUNTY = "050"
LEVEL_COUNTY_URBAN_RURAL = "085"
LEVEL_TRACT = "140"
LEVEL_BLOCK_GROUP = "150"
LEVEL_PLACE_IN_COUNTY = "155"
LEVEL_PLACE = "160"
LEVEL_METRO = "310"
LEVEL_METRO_STATE_PART = "320"
LEVEL_CONGRESSIONAL_DISTRICT = "500"
LEVEL_VOTING_DISTRICT = "700"
LEVEL_BLOCK = "750"

# The territory outside all census regions.
TERRITORY_STATE = "72"

# Census region codes and their names.
REGION_NAMES = {
    "1": "Northeast",
    "2": "Midwest",
    "3": "South",
    "4": "West",
    "9": "Not in a region (Puerto Rico)",
}

# The seven race groups of table P1, with the cell of each for all ages.
RACE_GROUPS = (
    ("white", "P0010003"),
    ("black", "P0010004"),
    ("american_indian", "P0010005"),
    ("asian", "P0010006"),
    ("pacific_islander", "P0010007"),
    ("other_race", "P0010008"),
    ("two_or_more", "P0010009"),
)

# The same groups among non-Hispanics (table P2).
NON_HISPANIC_RACE_CELLS = (
    "P0020005", "P0020006", "P0020007", "P0020008", "P0020009", "P0020010", "P0020011",
)

# Adults (table P3): six single races, then the cells of two to six races.
ADULT_SINGLE_RACE_CELLS = ("P0030003", "P0030004", "P0030005", "P0030006", "P0030007", "P0030008")
ADULT_MULTIRACE_CELLS = ("P0030010", "P0030026", "P0030047", "P0030063", "P0030070")

# Non-Hispanic adults (table P4): Hispanic adults, then six single races.
HISPANIC_ADULTS_CELL = "P0040002"
NON_HISPANIC_ADULT_CELLS = (
    ("nh_white", "P0040005"),
    ("nh_black", "P0040006"),
    ("nh_american_indian", "P0040007"),
    ("nh_asian", "P0040008"),
    ("nh_pacific_islander", "P0040009"),
    ("nh_other_race", "P0040010"),
)

# Group quarters (table P5) kept by the combined table.
GROUP_QUARTERS = (
    ("correctional", "P0050003"),
    ("juvenile", "P0050004"),
    ("college", "P0050008"),
    ("military", "P0050009"),
)

# Square metres to square miles, as used by the area reports.
SQ_MILES_PER_SQ_METRE = "0.0000003861"

# Key of one stored record of the combined table.
RECORD_KEY = ("YEAR", "STUSAB", "LOGRECNO")
