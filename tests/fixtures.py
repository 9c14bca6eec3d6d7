"""Hand-written package documents. All names, people and values are made up for the tests."""

HEADER = """<env>
  <param><idn_user user_name="analyst1" fullname="Test Analyst" email_address="analyst1@example.com"/></param>
  <module_request schema="4.1" pk="AB12000001" build_type="2" location="TEST" carrier_id="1"
      carrier_name="Example Mutual" line_id="118" line_desc="Property" schema_id="0" program_id="611"
      program_name="Home" version_desc="Spring" program_version="296.0000" parent_company="Example">
    <date_created>3/31/2025 1:51:06 PM_Property</date_created>
  </module_request>
</env>"""

INDEX = """<rt_info><rtd>
  <f name="rtd.dt0" desc="TerritoryGroup_LT" id="40" id_key="k0"/>
  <f name="rtd.dt1" desc="Superseded" id="41" id_key="k1"/>
  <f name="rtd.dt1" desc="2024 Base-Rate (%)" id="41" id_key="k1"/>
  <f name="rtd.dt2" desc="No File"/>
  <f name="notes.txt" desc="Ignored"/>
</rtd></rt_info>"""

TABLE0 = """<lkupvars>
  <l prod="118" table_prod="118" p="611" i="40" v="6.0000" dlm_table="2022-09-20 14:05:00.000"
     dlm_table_data="2022-09-20 14:06:00.000" dlm="44824.58750" table_count="99"/>
  <r i="10000" v="007~North~1.10" d="44824.58681" q="Z-1||"/>
  <r i="10001" v="008~~0.95"/>
  <r i="10002" v=" 009"/>
  <r i="10003" v="010~A&amp;B~1.00~surplus"/>
  <r v=""/>
</lkupvars>"""


def part(rows: list[str]) -> str:
    body = "".join(f'<r i="{r}" v="{r}~x"/>' for r in rows)
    return f'<lkupvars><l p="611" dlm="1"/>{body}</lkupvars>'


PROGRAM = """<export sub="1" line="118" schema="0" prog="611" ver="296.0000" verName="Spring" pk="AB12000001"
    gpk="CD34000001" ed="2025-03-31T13:26:32" ed_exact="2025-03-31T13:26:32" persisted="0"
    date_mask="mm/dd/yyyy" culture="en-US" decimal_symbol="." group_symbol=",">
  <schema>
    <categories><c l="118" i="0" p="0" d="Policy"/><c l="118" i="5" p="0" d="Dwelling"/></categories>
    <inputs>
      <iv l="1" i="10" dt="1" d="Other Line" qt="0" c="0" sys="0"/>
      <iv l="118" i="10" dt="1" d="Roof Age" qt="0" c="5" sys="0"/>
    </inputs>
  </schema>
  <seq n="1" u="0">
    <item pk="A1" rk="R1" alg="0" cat="0" d="Base Premium" dlm="2025-03-01" i="110" v="1" p="611" adv_type="0">
      <d t="10" i="20" cid="700" d="Roof Factor" cat="5" pk="C1" rk="R2" p="611" v="1" dlm="2025-03-01">
        <d t="6" i="40" d="Territory" cat="0" pk="T1" rk="R3" p="611" v="6" dlm="2022-09-20">
          <q i="1" v="GI_10" c="territory" t="1" m="Territory code"/>
        </d>
        <i n="1" t="1" ins="|GI_10|&lt;&gt;|{}|" seq_t="2" seq_f="-2"/>
        <i n="2" t="0" ins="PL_40*{1.05}!RP2" ins_tar="PC_700" seq_t="-2"/>
      </d>
      <d t="8" i="30" d="Premium" cat="0"/>
      <i n="1" t="1" ins="|GI_10|&gt;|{20}|" seq_t="2" seq_f="-2"/>
      <i n="2" t="0" ins="PC_700+{25}!R2" ins_tar="GR_30" seq_t="-2"/>
    </item>
  </seq>
</export>"""

PACKAGE_ID = "inbox/1_118_0_611_296.0000.srp"


def package_files() -> dict[str, dict[str, str]]:
    return {
        PACKAGE_ID: {
            "header.xml": HEADER,
            "rt_summary.xml": INDEX,
            "AB12000001.xml": PROGRAM,
            "srp.xml": '<srp k="AB12000001"/>',
            "rtd/rtd.dt0": TABLE0,
            "rtd/rtd.dt3": part(["a"]),
            "rtd/rtd.dt3.1": part(["b", "c"]),
            "rtd/rtd.dt3.2": part(["d"]),
            "rtd/rtd.dt3.10": part(["e", "f"]),
        }
    }
