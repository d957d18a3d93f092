-- The weighted scores of the age model by dimension and feature. A null feature is the default.
SELECT dimension, unnest(features) AS feature,
       [(c * weight)::DOUBLE FOR c IN coefficients] AS scores
FROM (VALUES
    ('device', 0.10, ['iOS'], [0.7, 0.6, 0.5, 0.4, 0.3, 0.2]),
    ('device', 0.10, ['Android'], [0.8, 0.7, 0.6, 0.5, 0.4, 0.3]),
    ('search', 0.15, ['时尚与潮流'], [0.9, 0.7, 0.5, 0.3, 0.2, 0.1]),
    ('search', 0.15, ['性价比'], [0.2, 0.4, 0.6, 0.7, 0.8, 0.8]),
    ('search', 0.15, ['健康与养生', '家庭与育儿'], [0.1, 0.2, 0.4, 0.6, 0.8, 0.7]),
    ('search', 0.15, ['科技与数码'], [0.8, 0.6, 0.4, 0.3, 0.2, 0.1]),
    ('search', 0.15, ['学习与发展'], [0.4, 0.5, 0.6, 0.7, 0.8, 0.7]),
    ('time', 0.10, ['凌晨'], [0.2, 0.1, 0.1, 0.1, 0.1, 0.1]),
    ('time', 0.10, ['早晨'], [0.1, 0.1, 0.1, 0.1, 0.2, 0.3]),
    ('time', 0.10, ['上午'], [0.2, 0.2, 0.2, 0.2, 0.3, 0.4]),
    ('time', 0.10, ['中午'], [0.4, 0.4, 0.4, 0.4, 0.4, 0.3]),
    ('time', 0.10, ['下午'], [0.4, 0.5, 0.5, 0.5, 0.5, 0.4]),
    ('time', 0.10, ['晚上'], [0.8, 0.7, 0.6, 0.5, 0.4, 0.3]),
    ('time', 0.10, ['夜间'], [0.9, 0.7, 0.5, 0.3, 0.2, 0.1]),
    ('price', 0.15, ['low'], [0.8, 0.6, 0.4, 0.3, 0.2, 0.1]),
    ('price', 0.15, ['mid'], [0.2, 0.4, 0.6, 0.7, 0.8, 0.7]),
    ('price', 0.15, ['high'], [0.1, 0.2, 0.3, 0.4, 0.5, 0.6]),
    ('brand', 0.20, ['TCL'], [0.2, 0.3, 0.4, 0.5, 0.6, 0.7]),
    ('brand', 0.20, ['苹果', '联想', '小米'], [0.9, 0.8, 0.7, 0.7, 0.7, 0.5]),
    ('brand', 0.20, ['欧莱雅'], [0.5, 0.6, 0.8, 0.8, 0.9, 0.2]),
    ('brand', 0.20, ['香奈儿'], [0.3, 0.4, 0.6, 0.8, 0.9, 0.2]),
    ('brand', 0.20, [NULL], [0.1, 0.2, 0.3, 0.4, 0.5, 0.6]),
    ('category', 0.30, ['数码', '手机', '电脑办公', '个护化妆', '服饰内衣'],
     [0.9, 0.8, 0.6, 0.4, 0.2, 0.1]),
    ('category', 0.30,
     ['家居家装', '图书、音像、电子书刊', '厨具', '鞋靴', '母婴', '汽车用品', '珠宝', '家用电器'],
     [0.2, 0.4, 0.6, 0.8, 0.9, 0.7]),
    ('category', 0.30, [NULL], [0.1, 0.2, 0.4, 0.5, 0.8, 0.9])
) AS model(dimension, weight, features, coefficients)
