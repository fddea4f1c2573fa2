"""The supplier site profile: selectors, phrases, separators and request addresses.

Everything that ties the jobs to one supplier's markup lives here, so a changed site means a
changed profile rather than changed operators.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SiteProfile:
    # Base address of the supplier site; request URLs are built from it without encoding.
    base_url: str = "https://shop.example.com"
    detail_path: str = "/pds?SKU="
    detail_suffix: str = "&ProductQuantity=20000"
    component_suffix: str = "&ProductQuantity=20000&SynchronizationAjaxToken=1"
    search_path: str = "/search?SearchType=all&SearchTerm="
    site_name: str = "shop.example.com"

    # CSS selectors the supplier's pages are read with.
    price_selector: str = "span.price"
    stock_row_selector: str = "tr.values-tr"
    row_qty_selector: str = "td.qty-available"
    row_flag_selector: str = "td.requestedPackageStatus .availability-flag"
    banner_selector: str = "#productAvailabilityInformation .availability-flag"
    bundle_marker_selector: str = "tr#productBomArticlesInformation"
    bom_cell_selector: str = ".BomArticlesTable .productDataTableQty"
    bom_link_selector: str = "a.product-sku-title"
    min_qty_selector: str = "input[data-testid=PDSQuantity]"
    min_qty_attribute: str = "value"
    headline_selector: str = "p.headlineStyle4"
    green_flag_selector: str = "span.availability-flag[style='color:#339C76']"
    any_qty_selector: str = ".qty-available"

    # Phrases and status texts of the supplier and of the report, in Turkish as on the site:
    # in-stock phrase, failed-search suffix, no-information status, bundle status, error marker.
    in_stock_phrase: str = "stokta mevcut"
    not_found_suffix: str = " için aramanız başarısız oldu."
    no_stock_info: str = "Stok bilgisi bulunamadi"
    bundle_status: str = "set urun"
    error_marker: str = "HATA"
    currency_token: str = "TL"

    @property
    def not_on_site_text(self) -> str:
        """The status text shown for a code that the supplier does not carry."""
        return f"urun {self.site_name} de bulunmuyor"


DEFAULT_PROFILE = SiteProfile()
