-- Each zodiac sign with its first and last day, as month * 100 + day.
SELECT * FROM (VALUES
    ('摩羯座', 101, 119), ('水瓶座', 120, 218), ('双鱼座', 219, 320), ('白羊座', 321, 419),
    ('金牛座', 420, 520), ('双子座', 521, 621), ('巨蟹座', 622, 722), ('狮子座', 723, 822),
    ('处女座', 823, 922), ('天秤座', 923, 1023), ('天蝎座', 1024, 1122), ('射手座', 1123, 1221),
    ('摩羯座', 1222, 1231)
) AS spans(sign, first_day, last_day)
