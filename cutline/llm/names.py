"""Common personal names by script and gender, for name detection and surrogate generation."""

# Given names by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily
        Emma Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Katrin Laura Linda Lisa
        Lucia Margaret Maria Marie Mary Monika Nancy Olivia Patricia Sarah Sophie Susan""".split(),
    (
        "latin",
        "male",
    ): """Andreas Andrew Antonio Carlos Charles Daniel David Diego Edward George
        Hans Henry Jacques James Javier John Joseph Juan Kevin Klaus Louis Luis Matthew Michael
        Miguel Pablo Paul Peter Pierre Richard Robert Stefan Steven Thomas William""".split(),
    (
        "cyrillic",
        "female",
    ): """Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана
        Татьяна""".split(),
    (
        "cyrillic",
        "male",
    ): """Александр Алексей Андрей Дмитрий Иван Максим Михаил Николай Павел
        Сергей""".split(),
    ("han", "female"): list("芳娜静丽艳娟霞婷雪琳梅兰莉萍玲岚"),
    ("han", "male"): list("伟强磊军勇杰涛超刚鹏辉斌浩峰宇龙"),
}

# Family names by script. The Cyrillic ones are in their masculine form.
FAMILY_NAMES = {
    "latin": """Adler Baker Becker Bernard Carter Castro Dubois Evans Fischer Foster Garcia Harris
        Keller Lambert Meyer Moreau Navarro Ortega Parker Romero Turner Wagner Walker""".split(),
    "cyrillic": "Васильев Волков Зайцев Козлов Лебедев Морозов Новиков Орлов Попов Соколов".split(),
    "han": list(
        "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗郑梁谢宋唐许韩邓冯曹彭曾肖田董潘袁蔡蒋余"
    ),
}

# Syllables used to extend a surrogate name when the listed names are already taken.
SYLLABLES = {
    "latin": "ba be bo da de do fa ka ke la le li lo ma me mi na ne ra re ro sa se ta va".split(),
    "cyrillic": "ба бе ва ве да де за ка ла ле ли ма ми на ра ро са се та то".split(),
    "han": list("安晨楚丹凡方海嘉锦景可乐明宁平清秋然瑞思天文希晓新一亦雨悦云泽正子"),
}

# Honorifics that precede a name, keyed by the gender they imply.
TITLES = {
    "female": "Frau Madame Miss Mme Mrs Ms Señora Sra".split(),
    "male": "Herr Monsieur Mr Señor Sr".split(),
    "": "Dr Prof".split(),
}
