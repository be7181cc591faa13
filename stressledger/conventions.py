"""Lab conventions for file names, sheet labels and metrics."""

# Rules for classifying files on the file share.
TICKET_NAME_TOKEN = "作業伝票"
TEMPLATE_PATH_TOKEN = "テンプレート"
ITEM_MAP_FILE = "測定項目_抽出.xlsx"
RESULT_EXTENSION = "XLS"
EMPTY_TICKET_BYTES = 10_000

# Ticket sheets: the header row marker, layout-only labels, and each field's label.
TICKET_MARKER = "header"
TICKET_LAYOUT_LABELS = ("header", "↓")
TICKET_LABELS = {
    "model": "機種",
    "lot": "ロット",
    "serial": "S/N",
    "init_recipe": "イニシャル測定_レシピ名",
    "init_file": "イニシャル測定_ファイル名",
    "init_seq": "イニシャル測定_測定順",
    "loaded_at": "投入日時",
    "pulse_us": "パルス幅(us)_実測",
    "freq_khz": "周波数(kHz)_実測",
    "timer_h": "タイマー時間(h)_実際",
    "after_recipe": "アフター測定_レシピ名",
    "after_file": "アフター測定_ファイル名",
    "after_seq": "アフター測定_測定順",
    "work_order": "WorkOrder",
    "rack": "装置",
    "temp_c": "温度(℃)",
    "current_a": "電流(A)",
    "remarks": "備考",
}

# Result sheets: the tester's cell layout, and the column A label of each step attribute.
RESULT_SHEET = "Result"
RECIPE_ROW = 2
RECIPE_COLUMN = 2
STEP_ROW = 8
FIRST_STEP_COLUMN = 3
STEP_ROW_LABEL = "MEASURE #:"
DEVICE_CAPTION = "S/NO"
DELAY_ITEM = "DELAY"
UNTESTED_VALUE = "untest"
STEP_LABELS = {
    "item": "ITEM NAME:",
    "min_limit": "MIN LIMIT:",
    "max_limit": "MAX LIMIT:",
    "bias1": "BIAS 1:",
    "bias2": "BIAS 2:",
    "bias3": "BIAS 3:",
    "bias4": "BIAS 4:",
}

# SI prefixes and units that the tester writes in limits.
LIMIT_PREFIXES = {"p": 1e-12, "n": 1e-9, "u": 1e-6, "m": 1e-3, "k": 1e3}
LIMIT_UNITS = "AVR"

# The label of each item map field in row 1 of its workbook.
ITEM_MAP_LABELS = {
    "recipe": "レシピ",
    "step_no": "測定番号",
    "item": "測定項目",
    "metric": "測定項目_抽出",
}

# Tester items whose sign only indicates the bias direction.
LEAKAGE_ITEMS = ("IGSS", "IDSS")

# Metrics that are reported in milliohms although the tester reads ohms.
RESISTANCE_METRICS = ("Ron+", "Ron-")
MILLIOHMS_PER_OHM = 1000

# Smallest current in amperes that the tester resolves, by metric name token; first match wins.
DETECTION_FLOORS = {"IGSS": 4.00e-8, "IDSS": 3.04e-8}

# Metrics with a dedicated column in the fixed-schema reports, keyed by column name.
STANDARD_METRICS = {
    "idss_600v": "IDSS_600V",
    "idss_900v": "IDSS_900V",
    "igss_pos": "IGSS+",
    "igss_neg": "IGSS-",
    "ron_pos": "Ron+",
    "ron_neg": "Ron-",
    "vsd": "Vsd",
    "vth": "Vth",
}

# Excel's row limit per worksheet.
MAX_SHEET_ROWS = 1_048_576
