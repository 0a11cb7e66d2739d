"""Field layouts of proxy device logs."""

from dataclasses import dataclass

# Field names for each layout, in log line order.
_FIELDS = {
    "B": """
        date time time_taken c_ip cs_username cs_auth_group x_exception_id sc_filter_result
        cs_categories cs_referer sc_status s_action cs_method rs_content_type cs_uri_scheme cs_host
        cs_uri_port cs_uri_path cs_uri_query cs_uri_extension cs_user_agent s_ip sc_bytes cs_bytes
        x_virus_id
    """,
    "B_V0": """
        date time time_taken c_ip cs_username cs_auth_group x_exception_id sc_filter_result
        cs_categories cs_referer sc_status s_action cs_method rs_content_type cs_uri_scheme cs_host
        cs_uri_port cs_uri_path cs_uri_query cs_uri_extension cs_user_agent s_ip sc_bytes cs_bytes
        x_virus_id x_bluecoat_application_name x_bluecoat_application_operation r_ip
    """,
    "B_V1": """
        date time time_taken c_ip cs_username cs_auth_group x_exception_id sc_filter_result
        cs_categories cs_referer sc_status s_action cs_method rs_content_type cs_uri_scheme cs_host
        cs_uri_port cs_uri_path cs_uri_query cs_uri_extension cs_user_agent s_ip sc_bytes cs_bytes
        x_virus_id x_bluecoat_application_name x_bluecoat_application_operation
        x_bluecoat_transaction_uuid x_icap_reqmod_header x_icap_respmod_header
    """,
    "B_V2": """
        date time time_taken c_ip cs_username cs_auth_group s_supplier_name s_supplier_ip
        s_supplier_country s_supplier_failures x_exception_id sc_filter_result cs_categories
        cs_referer sc_status s_action cs_method rs_content_type cs_uri_scheme cs_host cs_uri_port
        cs_uri_path cs_uri_query cs_uri_extension cs_user_agent s_ip sc_bytes cs_bytes x_virus_id
        x_bluecoat_application_name x_bluecoat_application_operation cs_threat_risk
        x_bluecoat_transaction_uuid x_icap_reqmod_header x_icap_respmod_header
    """,
    "B_V3": """
        localtime time_taken c_ip cs_username x_cs_auth_domain x_auth_credential_type cs_auth_group
        s_supplier_name s_supplier_ip s_supplier_country s_supplier_failures x_exception_id
        sc_filter_result cs_categories cs_referer sc_status s_action cs_method rs_content_type
        cs_uri_scheme cs_host cs_uri_port cs_uri_path cs_uri_query cs_uri_extension cs_user_agent
        s_ip sc_bytes cs_bytes x_virus_id x_bluecoat_application_name
        x_bluecoat_application_operation cs_threat_risk x_bluecoat_transaction_uuid
        x_icap_reqmod_header x_icap_respmod_header r_ip
    """,
    "V": """
        timestamp s_action sc_status sc_bytes cs_method s_hierarchy cs_username c_ip c_port cs_host
        rs_content_type cs_bytes s_ip cs_uri_port cs_auth_group cs_categories cs_user_agent cs_url
        cs_uri
    """,
}

EXTRA_FIELD = "empty"


@dataclass(frozen=True)
class Layout:
    """The ordered field names of a log line."""

    name: str
    fields: tuple[str, ...]

    @property
    def has_extra_field(self) -> bool:
        """Whether this layout includes the empty field caused by a double space."""
        return EXTRA_FIELD in self.fields

    def with_extra_field(self) -> "Layout":
        """Return the variant for devices that write two spaces before the status code."""
        index = self.fields.index("sc_status")
        return Layout(
            self.name, (*self.fields[:index], EXTRA_FIELD, *self.fields[index:])
        )


LAYOUTS = {
    name: Layout(name, tuple(fields.split())) for name, fields in _FIELDS.items()
}
NEWEST_LAYOUT = LAYOUTS["B_V3"]
SECOND_VENDOR_LAYOUT = LAYOUTS["V"]

# All supported layouts. Rows reference a layout by its index in this tuple.
PROXY_LAYOUTS = (
    *LAYOUTS.values(),
    *(layout.with_extra_field() for layout in LAYOUTS.values()),
)
