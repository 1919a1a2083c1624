"""Defaults shared by reports and jobs.

Every value here is only a default: each report and job takes it as a
parameter.
"""

# Report day used when a caller names none.
DEFAULT_REPORT_DAY = "2025-03-05"

# Topic names of the routed app logs and of the new-order change topic.
STARTUP_TOPIC = "startup"
EVENT_TOPIC = "event"
NEW_ORDER_TOPIC = "new_order"

# Change-feed scope: the subscribed database and the row-change entry type.
SHOP_DATABASE = "shop"
ROW_CHANGE_ENTRY = "ROWDATA"
ORDER_TABLE = "order_info"

# Coupon-abuse rule: window, slide, account threshold and the action names.
ALERT_WINDOW_MS = 300_000
ALERT_SLIDE_MS = 5_000
ALERT_MIN_ACCOUNTS = 3
COUPON_ACTION = "coupon"
CLICK_ACTION = "clickItem"
CART_ACTION = "addCart"

# Phone mask: characters kept, then this many asterisks.
PHONE_KEEP_CHARS = 4
PHONE_MASK = "*******"

# Order create_time text form.
CREATE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
CREATE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Tile ids and names of the dashboard's headline totals, in display order.
TOTAL_TILES = [
    ("dau", "新增日活"),
    ("new_mid", "新增设备"),
    ("order_amount", "新增交易额"),
]

# The 18 columns of an order_info row image, in table order.
ORDER_COLUMNS = [
    "id", "province_id", "consignee", "order_comment", "consignee_tel",
    "order_status", "payment_way", "user_id", "img_url", "total_amount",
    "expire_time", "delivery_address", "create_time", "operate_time",
    "tracking_no", "parent_order_id", "out_trade_no", "trade_body",
]

# Fields of the two decoded log records.
STARTUP_FIELDS = ["type", "mid", "uid", "appid", "area", "os", "ch", "vs"]
EVENT_FIELDS = ["type", "mid", "uid", "appid", "area", "os", "ch",
                "evid", "pgid", "npgid", "itemid"]
