"""A small, complete set of input tables covering the edge cases that the schemas allow.

All names, values and malformed lines are synthetic test data.
"""

import random
from datetime import UTC, datetime, timedelta
from math import inf, nan

from spinweave.molecules.pairs import LABEL
from tests.support import write_table

SPECIAL_CHARS_NAME = ' 2,2′-"cis" é\\\n#x\r '
LARGE_INT = 2**62
START = datetime(2025, 1, 1, 23, 30, tzinfo=UTC)
PAIR_HEADER = "id,molecule_name,atom_index_0,atom_index_1,type"


def _make_structures(rng):
    sizes = {
        "chain": 24,
        "small": 4,
        "Small": 3,
        SPECIAL_CHARS_NAME: 4,
        "\U0001d6fc": 3,
        "～": 3,
    }
    rows = [
        (name, index, "HCHN"[index % 4], *(round(rng.uniform(-3, 3), 4) for _ in "xyz"))
        for name, size in sizes.items()
        for index in range(size)
    ]
    rows += [
        ("broken", 0, "H", 0.0, 0.0, 0.0),
        ("broken", 1, "C", -0.0, 0.0, 0.0),
        ("broken", 2, None, 1.0, 2.0, 2.0),
        ("broken", 3, "c", nan, 1.0, 1.0),
        ("broken", 4, "N", 1.0, -inf, None),
        ("broken", LARGE_INT, "C", 3.0, 0.0, 4.0),
        ("unpaired", 0, "O", 1.0, 1.0, 1.0),
    ]
    return rows + rows[::5]


def _pairs(structures):
    atoms = {(name, index): element for name, index, element, *_ in structures}
    pairs = [
        (name, index, index + step, f"{step}JH{atoms[name, index + step]}")
        for name, index in atoms
        for step in (1, 2, 3)
        if (name, index + step) in atoms
    ]
    return pairs + 2 * [
        ("broken", 0, LARGE_INT, "2JHC"),
        ("broken", 0, 0, "2JHH"),
        ("broken", 0, 99, "3JHC"),
        ("small", 0, 1, None),
        ("small", 2, 1, ""),
        ("small", 2, 3, "1jhn"),
        ("small ", 0, 1, "1JHC "),
    ]


def _make_csv_lines():
    files = {
        ("a/train.csv", 0): [
            f"\ufeff{PAIR_HEADER},scalar_coupling_constant\r",
            "1,m,0,1,1JHC,84.5\r",
            '"2","m, ""x""","0","1","",".5e1"',
            "+3,m,00,-1, 1JHC ,7.",
            "",
            "\r",
            "4,m,0,1,1JHC",
            "5,m,0,1,1JHC,1,2",
            '6,"m,0,1,1JHC,1',
            '7,m"x,0,1,1JHC,1',
            '8,"m"x,0,1,1JHC,1',
            "9,m,0,1,1JHC,NaN",
            "10,m, 0,1,1JHC,1",
            "11,m,0,1.0,1JHC,1",
            "12,m,0,1,1JHC,1d",
            "9223372036854775808,m,0,1,1JHC,1",
            "9223372036854775807,m,0,1,1JHC,1e999",
            "١,m,0,1,1JHC,1",
            "13,,0,1,1JHC,1",
            '14,"' + 'long, ""name"" ' * 3000 + '",0,1,1JHC,1',
            "solver stopped," * 3000,
        ],
        ("b/train.csv", 1): [
            "extra,scalar_coupling_constant,type,atom_index_1,atom_index_0,molecule_name,id",
            "x,90,1JHC,1,0,m,1",
            "x,91,1JHC,1,0,m,1",
        ],
        ("a/test.csv", 0): [
            PAIR_HEADER,
            "1,m,0,1,1JHC",
            "2,m,0,2,2JHC",
            "3,n,0,1,",
            "2,m,1,2,",
        ],
        ("a/structures.csv", 0): [
            "molecule_name,atom_index,atom,x,y,z",
            "m,0,H,0,0,0",
            "m,1,C,9,0,0",
            "m,1,C,1,0,0",
            "m,2,,0,2,",
            "small,0,,,,",
            "m,,C,1,1,1",
        ],
        ("b/test.csv", 1): [PAIR_HEADER, "1,m,0,1,1JHC"],
        ("b/structures.csv", 1): ["molecule,atom_index,atom,x,y,z", "m,0,H,0,0,0", ""],
        ("c/test.csv", 2): [PAIR_HEADER],
        ("c/structures.csv", 2): [None, "m,0,H,0,0,0"],
        ("c/train.csv", 2): ['id,"molecule_name', "1,m"],
        ("c/pretrain.csv", 2): ["a,b,,a", "1,,x,2", "2,,1,2.5"],
    }
    return [
        (name, line_number, text, START + timedelta(days=day))
        for (name, day), lines in files.items()
        for line_number, text in enumerate(lines, start=1)
        if text is not None
    ]


def _make_revisions():
    def at_hour(hours):
        return START + timedelta(hours=hours)

    rows = [
        (1, "small", 0, "H", 1.0, 1.0, 1.0, at_hour(0), at_hour(24)),
        (2, "small", 0, None, nan, 2.0, 2.0, at_hour(1), at_hour(26)),
        (3, "small", 0, "H", 3.0, 3.0, 3.0, at_hour(0), at_hour(90)),
        (4, "chain", 1, "C", 0.5, 0.5, 0.5, at_hour(50), at_hour(91)),
        (5, "chain", 1, "N", 0.7, 0.5, 0.5, at_hour(50), at_hour(92)),
        (6, "small ", 0, "H", 0.0, 0.0, 0.0, at_hour(100), at_hour(100)),
        (7, "small ", 1, "C", 1.0, 0.0, 0.0, at_hour(100), at_hour(101)),
    ]
    return rows + rows[:3]


def _make_forests():
    tree = {
        1: ("dist", 3.5, 5.0, 100, 40.0),
        2: ("molecule_atom_index_0_dist_std", 0.9, 9.0, 50, 20.0),
        3: ("molecule_couples", 9.0, 1.0, 50, 20.0),
        4: ("type", 99.0, 11.0, 25, 5.0),
        5: ("y_0", None, 7.0, 25, 5.0),
        6: ("y_0", 0.0, 2.0, 25, 5.0),
        7: ("DIST", 99.0, 0.0, 25, 5.0),
        **{
            node_id: (None, None, node_id / 4, 12, 1.0)
            for node_id in (8, 9, 10, 11, 12, 14, 15)
        },
    }
    stump = {1: (None, None, 3.0, 10, 0.0)}
    forests = {"fc": [tree, stump], "sd": [stump], "pso": [tree], LABEL: [tree]}
    return [
        (target, tree_no, node_id, *node)
        for target, trees in forests.items()
        for tree_no, nodes in enumerate(trees)
        for node_id, node in nodes.items()
    ]


def write_edge_case_tables(folder):
    rng = random.Random(7)

    def sample_value():
        return (
            rng.choice([nan, inf, -inf, None])
            if rng.random() < 0.08
            else rng.uniform(-9, 9)
        )

    structures = _make_structures(rng)
    pairs = _pairs(structures)
    contributions = [
        (*pair, *(sample_value() for _ in range(4)))
        for pair in dict.fromkeys(pairs[2:])
    ]
    contributions.append(("absent", 0, 1, "1JHC", 1.0, 1.0, 1.0, 1.0))
    atoms = [*dict.fromkeys(row[:2] for row in structures[3:]), ("absent", 0)]
    charges = [(*atom, sample_value()) for atom in atoms]
    tensors = [(*atom, *(sample_value() for _ in range(9))) for atom in atoms[2:]]
    test_pairs = [(7 * i - 20, *pair) for i, pair in enumerate(pairs[::2])]
    tables = {
        "train_pairs": [
            (LARGE_INT + i, *pair, sample_value()) for i, pair in enumerate(pairs)
        ],
        "test_pairs": test_pairs,
        "structures": structures,
        "scalar_coupling_contributions": contributions + contributions[::4],
        "sample_submission": [(row[0], 0.0) for row in reversed(test_pairs[3:])]
        + [(LARGE_INT, 0.0)],
        "mulliken_charges": charges + charges[::3],
        "magnetic_shielding_tensors": tensors + tensors[::3],
        "potential_energy": [
            ("small", -40.5),
            ("small", -40.5),
            ("broken", nan),
            ("absent", -1.0),
        ],
        "structure_revisions": _make_revisions(),
        "csv_lines": _make_csv_lines(),
        "saved_forests": _make_forests(),
    }
    for table, rows in tables.items():
        write_table(folder / f"{table}.parquet", table, rows)
    return str(folder)
