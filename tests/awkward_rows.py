"""Edge-case input rows for the jobs. All posts, names and malformed files are synthetic test data."""

import math
from datetime import UTC, date, datetime, timedelta

import numpy as np

from assayer.sources.schemas import ENGINE_SENSORS, ENGINE_SETTINGS, WINE_MEASUREMENTS

NAN = math.nan
NOON = datetime(2022, 12, 6, 12, tzinfo=UTC)

TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\r",
    "\r\n",
    '"',
    '""',
    ",",
    "\\",
    '\\"',
    "a\\",
    "\\N",
    "null",
    "NA",
    "#first",
    "\x00",
    " both ends ",
    "one\r\ntwo\rthree\nfour\r",
    'say "hi", then\\n',
    "\ufeffmark",
    "tab\there",
    "\u2028line\x85",
]
_CONTENTS = [
    *TEXTS,
    "START now RT\u00a0@a_b: http://x.example/#frag\u2003next HTTP://kept https://",
    "@QuorvaneAir",
    "x@QuorvaneAir",
    "@quorvaneair_2",
    "é@QUORVANEAIRé",
    "zelmocoin, Velandrix and @QuorvaneAir",
    "#LanthornFiles orchard  routers",
    "Orchard Routers!",
    "R#T x @#a ht#tp://y z",
    "not very good, never good and very very bad",
    "I don\u2019t love it\u2019s crew's 123 a's 's",
    "GOOD but BAD!!!!! But good",
    "GOOD BUT BAD",
    "good bad!",
    "not not not good",
    "...!!! ?",
    "'good' (bad) --very-- \"love\"",
    "İYİ ΟΔΟΣ Straße 🙂 \uffff good",
    "slightly barely slightly good",
]
POSTS = [
    {
        "post_id": i,
        "posted_at": NOON + timedelta(microseconds=i),
        "content": content,
        "username": username,
    }
    for i, content in enumerate(_CONTENTS)
    for username in [["QUORV_ping_bot", "quorv_ping_bot\n", None, ""][i % 4]]
    * (1 + i % 3)
] + [
    {
        "post_id": 100 + i,
        "posted_at": NOON + timedelta(hours=hours, microseconds=micros),
        "content": "Velandrix",
    }
    for i, (hours, micros) in enumerate(
        [(-12, -1), (-12, 0), (12, -1), (12, 0), (12, -1)]
    )
]

_NAMES = [
    None,
    "",
    "No comma",
    "A,",
    "A, . B",
    "A,\u00a0Dr\u2003. B",
    "A, the Countess. of B",
    "A, dr. B",
    "A, Col, Major. C",
    "A, Drum Major",
    "É, Mrs. Z",
    "\uffff, Dona. Z",
    "🙂, Capt. Z",
]
PASSENGERS = [
    {
        "passenger_id": -1 - i,
        "survived": [0, 1, 1, 0, None, 2][i % 6],
        "pclass": [None, 1, 7][i % 3],
        "full_name": name,
        "sex": [None, "Male", "male", "female", ""][i % 5],
        "age": [None, NAN, 0.0, 40.5][i % 4],
        "sibsp": [None, 3][i % 2],
        "ticket": ["STAFF", "staff", " STAFF", None][i % 4],
        "fare": [NAN, 0.0, 12.0, None, 90.0][i % 5],
        "cabin": ["", " ", None][i % 3],
        "embarked": [None, "NA", "q"][i % 3],
    }
    for i, name in enumerate(_NAMES * 2)
]

WINES = [
    {"wine_id": -1, "quality": 5},
    {"wine_id": -2, **dict.fromkeys(WINE_MEASUREMENTS, NAN), "quality": 12},
    {"wine_id": -3, **dict.fromkeys(WINE_MEASUREMENTS, 1.0)},
    {"wine_id": -4, "alcohol": 40.0, "quality": -1},
]

_CASES = {
    "straight": [(label, label, score / 10) for score in range(6) for label in (0, 1)],
    "certain": [
        (1, 0, 0.0),
        (0, 1, 1.0),
        (1, 1, 1.5),
        (0, 0, -0.5),
        (1, 1, NAN),
        (2, 1, 0.5),
        (0, 7, None),
    ],
    "undecided": [(1, None, 0.9), (0, None, 0.2), (None, 1, 0.3)],
    "negative_class": [(-1, 10, None), (10, 10, None)],
}
EVAL_CASES = [
    {
        "case_id": 1,
        "model_name": model,
        "label": label,
        "prediction": prediction,
        "score": score,
    }
    for model, cases in _CASES.items()
    for label, prediction, score in cases
]

SENSOR_READINGS = [
    {
        "dataset": dataset,
        "unit_num": unit,
        "time_cycles": i * cycle_step - 3,
        **{
            name: math.sin(i * frequency)
            for frequency, name in enumerate(ENGINE_SETTINGS + ENGINE_SENSORS)
        },
        "meas_2": {3: None, 100: NAN}.get(i, i**3 / 7),
        "meas_4": None,
    }
    for dataset, unit, length, cycle_step in [
        ("X", 1, 50, 1),
        ("X", 2, 51, 10**12),
        ("X", 3, 140, 2),
        ("Y", 1, 1, 1),
    ]
    for i in [*range(length), 0]
]

LEADS = [
    {
        "crm_reference_id": ["007", "7", " 7", "", "#7"][i % 5],
        "program": text,
        "student_type": TEXTS[-i],
        "exported_at": NOON + timedelta(microseconds=i * 7 % 23),
        "date_inq": date(2022, 1, 1) if i % 2 else None,
        "enrolled_date": date(1999, 12, 31) if i % 3 else None,
        "started_classes": text,
    }
    for i, text in enumerate(TEXTS)
] * 2

SWING_CLIPS = [
    {"record_no": -1},
    {"record_no": -2, "clip_id": [[]], "split": []},
    {
        "record_no": -3,
        "clip_id": [[900_001, 5]],
        "player": [],
        "event_frames": [[]],
        "bbox": [None],
        "split": [[None]],
    },
    {
        "record_no": -4,
        "clip_id": [[900_001], [6]],
        "player": [None, "B"],
        "split": [[9]],
    },
]

_NUMBERS = " ".join(["-1.50"] * 24)
_LOG_LINES = [
    f"9 1 {_NUMBERS}  ",
    f"9 1 {_NUMBERS}",
    f"-9 002 {_NUMBERS} ",
    "",
    " \t",
    f" 9 3 {_NUMBERS}",
    f"9 4.0 {_NUMBERS}",
    f"9  5 {_NUMBERS}",
    f"9 6 {_NUMBERS} 1",
    f"9 7 {_NUMBERS}e3",
    f"9 8 {_NUMBERS}\t",
    f"{'9' * 20} 9 {_NUMBERS}",
]
_DATE = '"date": "2022-12-06T01:02:03-05:30"'
_JSON_LINES = [
    f'{{"id": 2, {_DATE}, "content": "edited \\ud83d\\ude42\\n\\"", "user": {{"username": "u"}}, "other": [1]}}',
    f'{{"id": 2, {_DATE}, "content": "\uffff"}}',
    f'{{"id": 2, {_DATE}, "content": "🙂\u2028", "user": null}}',
    f' {{"id": -5, {_DATE}, "content": "", "user": "not an object"}} ',
    '{"id": 1, "date": "2022-12-06T12:00:00.000001Z", "content": "", "user": {"username": "quorv_ping_bot\\n"}}',
    f'{{"id": 6, {_DATE}}} trailing',
    f'{{"id": 7, {_DATE}}}{{"id": 8, {_DATE}}}',
    f'[{{"id": 9, {_DATE}}}]',
    f'{{"id": "10", {_DATE}}}',
    f'{{"id": 1.5, {_DATE}}}',
    f'{{"id": {2**63}, {_DATE}}}',
    f"{{'id': 11, {_DATE}}}",
    '{"id": 12, "date": "2022-12-06T01:02:03"}',
    '{"id": 13, "date": "2022-02-30T01:02:03Z"}',
    f'{{"id": 14, {_DATE}',
    "null",
    "",
]
_CSV_LINES = [
    "Name,PassengerId,Age,Fare,Extra",
    '" A, ""B"" ",1,,-0.5,x',
    '"",2,3,4,',
    "C\\,003,1.25,0,",
    "",
    "  ",
    "D,,1,1,",
    "E,4,1e3,1,",
    "F,5, 1,1,",
    "G,6.0,1,1,",
    "H,7,NaN,1,",
    "I,8,1,1",
    "J,9,1,1,,",
    f"K,{2**63},1,1,",
]
_FILES = {
    "sensors/odd/train_FD009.txt": "\r\n".join(_LOG_LINES),
    "sensors/odd/test_FD009.txt": _LOG_LINES[0],
    "sensors/odd/train_FD001.txt": None,
    "posts/odd.txt": "\r\n".join(_JSON_LINES),
    "posts/none.txt": None,
    "passengers/odd/train.csv": "\r\n".join(_CSV_LINES),
    "passengers/odd/test.csv": "",
    "wines/none.csv": None,
    "passengers/marked/test.csv": chr(0xFEFF)
    + "PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
    "\n1,,,,,,,,,,\n",
    "imgs/train/c0/none.png": None,
    **dict.fromkeys(
        f"videos_160/{name}"
        for name in ["900001", "0900001.a.b", "900001x.mp4", "a/900001.mp4"]
    ),
    **dict.fromkeys(
        f"videos_160/{name}" for name in ["0" * 13 + "900001.mp4", "900001\n", ".mp4"]
    ),
}
DATA_FILES = [
    {
        "file_path": path,
        "modified_at": NOON,
        "size_bytes": 0,
        "content": text if text is None else text.encode(),
    }
    for path, text in _FILES.items()
]


def make_image_row(image):
    height, width, channels = image.shape
    return {
        "height": height,
        "width": width,
        "channels": channels,
        "pixels": image.astype(np.uint8).tobytes(),
    }


_random = np.random.default_rng(0)
_SHAPES = [
    (1, 1, 3),
    (1, 7, 1),
    (6, 1, 3),
    (2, 2, 3),
    (3, 3, 1),
    (9, 31, 3),
    (26, 29, 1),
    (2, 130, 3),
]
_IMAGES = [
    *[make_image_row(_random.integers(0, 256, shape)) for shape in _SHAPES],
    make_image_row(_random.integers(0, 45, (24, 24, 3))),
    make_image_row(np.full((5, 4, 3), [0, 0, 255])),
    make_image_row(np.full((4, 5, 3), [9, 9, 2])),
    make_image_row(
        np.kron(np.indices((6, 7)).sum(axis=0) % 2 * 255, np.ones((5, 5)))[:, :, None]
    ),
    {},
    {"height": 0, "width": 0, "channels": 3, "pixels": b""},
    {"height": -1, "width": -1, "channels": 1, "pixels": b"x"},
    {"height": 1, "width": 1, "channels": 4, "pixels": b"abcd"},
    {"height": 2**31 - 1, "width": 2**31 - 1, "channels": 3, "pixels": b"abc"},
]
_FEATURE_MAPS = [None, [], [1.0] * 15, [NAN] * 16, [None] + [1.0] * 15, [0.5] * 32]
DRIVER_IMAGES = [
    {
        "image_id": -1 - i,
        "img": f"{i}.jpg",
        "classname": ["c0", None, "C0", "c10"][i % 4],
        "feature_map": _FEATURE_MAPS[i % 6],
        **image,
    }
    for i, image in enumerate(_IMAGES)
]


def _make_face_detection(confidence, x1, y1, x2, y2):
    return [0.0, 1.0, confidence, x1, y1, x2, y2]


_SIZE = {"height": 8, "width": 16}
_FRAME_SEQUENCE = [
    {
        **_SIZE,
        "detections": [_make_face_detection(0.9, -0.1, -0.01, 1.2, 0.99)],
        "start_box": [1, 1, None, 2],
    },
    {**_SIZE, "start_box": [4, 2, 4, 4]},
    {
        **_SIZE,
        "detections": [
            _make_face_detection(0.7, 0.125, 0.25, 0.375, 0.75),
            _make_face_detection(0.75, 0.375, 0.25, 0.625, 0.75),
        ],
    },
    {
        **_SIZE,
        "detections": [
            _make_face_detection(0.1, 0.375, 0.25, 0.5, 0.75),
            _make_face_detection(0.8, 0.5, 0.5, 0.1, 0.1),
        ],
    },
    {
        **_SIZE,
        "detections": [
            None,
            [],
            _make_face_detection(NAN, 0, 0, 1, 1),
            _make_face_detection(0.9, 0, None, 1, 1),
            [0.9] * 8,
        ],
    },
    {"height": 8, "detections": [_make_face_detection(0.9, 0, 0, 1, 1)]},
    {
        **_SIZE,
        "detections": [_make_face_detection(0.2, 0, 0, 0.25, 0.5)],
        "start_box": [1, 2, 3],
    },
    {**_SIZE, "start_box": [3, 3, 0, 2]},
    {**_SIZE, "detections": [_make_face_detection(0.9, 0, 0, 1, 1)]},
]
VIDEO_FRAMES = [
    {"video_id": video_id, "frame_no": 3 * i, "captured_at": NOON, **frame}
    for video_id, frames in [
        (-1, _FRAME_SEQUENCE),
        (-2, _IMAGES),
        (-1, _FRAME_SEQUENCE),
    ]
    for i, frame in reversed(list(enumerate(frames)))
]


def _make_heat_map(joint, height, width, probs):
    return {"joint": joint, "height": height, "width": width, "probs": probs}


def _make_anchor(**overrides):
    offsets = dict(zip(("ty", "tx", "th", "tw"), _random.normal(size=4), strict=True))
    position = {"layer": 1, "grid": 3, "cell_y": 1, "cell_x": 2, "shape": 0}
    return {**position, **offsets, "logits": [9.0, 1.0, 1.0], **overrides}


_BOX = [-0.013, 0.5, 1.2, 0.999]
_OUTPUTS = [
    (
        -1,
        "hourglass",
        {
            "detection_scores": [
                0.375,
                0.625,
                0.3,
                0.29,
                NAN,
                None,
                0.9,
                0.9,
                0.9,
                0.9,
                0.9,
            ],
            "detection_classes": [1, 9, -3, 1, 1, 1, None, 130, 2, 2],
            "detection_boxes": [_BOX] * 7 + [[0.1, NAN, 0.2, 0.3], _BOX[:3]],
        },
    ),
    (-1, "resnet", {}),
    (
        -2,
        "resnet",
        {
            "detection_scores": [0.5],
            "detection_classes": [0],
            "detection_boxes": [_BOX],
        },
    ),
    (-1, "pose", {}),
    (
        -2,
        "pose",
        {
            "heat_maps": [
                None,
                _make_heat_map(0, 2, 3, [0.5] * 6),
                _make_heat_map(1, 3, 2, [0, 0, 0, 0.9, 0.9, 0]),
                _make_heat_map(2, 1, 1, [0.1]),
                _make_heat_map(3, 1, 2, [0.5]),
                _make_heat_map(3, 1, 1, [0.5]),
                _make_heat_map(4, 1, 2, [NAN, 0.5]),
                _make_heat_map(5, 0, 0, []),
                _make_heat_map(6, 1, 2, [None, 0.5]),
                _make_heat_map(7, -1, -1, [0.5]),
                _make_heat_map(14, 1, 1, [0.05]),
                _make_heat_map(15, 1, 1, [0.5]),
                _make_heat_map(None, 1, 1, [0.5]),
            ]
        },
    ),
    (-1, "ssd", {}),
    (
        -2,
        "ssd",
        {
            "anchors": [
                None,
                _make_anchor(layer=0, shape=3),
                _make_anchor(layer=6),
                _make_anchor(layer=-1),
                _make_anchor(shape=-1),
                _make_anchor(shape=6),
                _make_anchor(grid=0),
                _make_anchor(tx=NAN),
                _make_anchor(cell_y=None),
                _make_anchor(logits=None),
                _make_anchor(logits=[1.0, None]),
                _make_anchor(logits=[]),
                _make_anchor(layer=5, shape=5),
                _make_anchor(logits=[0.0, -800.0, 800.0]),
            ]
        },
    ),
    (
        -3,
        "ssd",
        {
            "anchors": [
                _make_anchor(grid=9, cell_x=cell % 12, cell_y=cell // 12)
                for cell in range(130)
            ]
        },
    ),
]
NET_OUTPUTS = [
    {
        "photo_id": photo_id,
        "model_name": model,
        "photo_height": 101,
        "photo_width": 333,
        **outputs,
    }
    for photo_id, model, outputs in _OUTPUTS * 2
]

EDGE_CASE_ROWS = {
    "posts": POSTS,
    "lexicon": [
        {
            "word": "straße",
            "polarity": 0.5,
            "valence": 0.0,
            "is_negation": False,
            "is_stop": False,
        }
    ],
    "passengers": PASSENGERS,
    "wines": WINES,
    "eval_cases": EVAL_CASES,
    "sensor_readings": SENSOR_READINGS,
    "leads": LEADS,
    "swing_clips": SWING_CLIPS,
    "data_files": DATA_FILES,
    "driver_images": DRIVER_IMAGES,
    "video_frames": VIDEO_FRAMES,
    "net_outputs": NET_OUTPUTS,
}
