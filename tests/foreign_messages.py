"""Short synthetic commit messages in 25 languages that are absent from the sample tables.

This is a held-out set, written independently of the lexicon and its sample texts, on other topics.
"""

_MESSAGES = {
    "it": "sposta il carrello nella barra laterale; colori del grafico cambiati; ordinamento "
    "alfabetico dei prodotti; pulizia dei fogli di stile; tradotte le etichette mancanti",
    "nl": "winkelwagen naar zijbalk verplaatst; kleuren van grafiek gewijzigd; producten alfabetisch "
    "sorteren; stijlbladen opgeruimd; ontbrekende labels vertaald",
    "pl": "przeniesiono koszyk do paska bocznego; zmienione kolory wykresu; sortowanie produktów "
    "alfabetycznie; porządki w arkuszach stylów; przetlumaczono brakujace etykiety",
    "tr": "sepet kenar çubuğuna taşındı; grafik renkleri değiştirildi; ürünleri alfabetik sırala; "
    "stil dosyaları temizlendi; eksik etiketler cevrildi",
    "id": "pindahkan keranjang ke bilah samping; warna grafik diganti; urutkan produk menurut abjad; "
    "merapikan lembar gaya; menerjemahkan label kosong",
    "vi": "chuyển giỏ hàng sang thanh bên; chỉnh màu biểu đồ; sắp xếp sản phẩm theo tên; dọn dẹp tệp "
    "giao diện; dich nhan con thieu",
    "sv": "flytta varukorgen till sidofältet; bytte diagrammets färger; sortera produkterna i "
    "bokstavsordning; städade stilmallarna; översatte saknade etiketter",
    "cs": "košík přesunut do bočního panelu; změněny barvy grafu; řazení výrobků podle abecedy; úklid "
    "stylů; prelozeny chybejici popisky",
    "ro": "mută coșul în bara laterală; schimbat culorile graficului; sortarea produselor alfabetic; "
    "curățare foi de stil; tradus etichetele lipsa",
    "hu": "kosár áthelyezése az oldalsávba; grafikon színei megváltoztatva; termékek rendezése "
    "ábécé szerint; stíluslapok takarítása; hianyzo cimkek leforditva",
    "da": "flyt indkøbskurven til sidebjælken; grafens farver udskiftet; sortér varerne efter "
    "bogstav; oprydning af typografiark; manglende mærkater oversat",
    "fi": "siirrä ostoskori sivupalkkiin; kaavion värit vaihdettu; tuotteet aakkosjärjestykseen; "
    "tyylitiedostojen siivous; puuttuvat otsikot kaannetty",
    "ca": "mou la cistella cap al menú lateral; canviats els colors del gràfic; ordena productes "
    "alfabèticament; neteja dels fulls d'estil; tradueix etiquetes pendents",
    "hr": "košarica premještena u bočnu traku; promijenjene boje grafikona; sortiranje proizvoda "
    "po abecedi; čišćenje stilova; prevedene oznake koje nedostaju",
    "lt": "krepšelis perkeltas į šoninę juostą; pakeistos diagramos spalvos; prekių rikiavimas pagal "
    "abėcėlę; sutvarkyti stiliai; isverstos trukstamos etiketes",
    "lv": "grozs pārvietots uz sānjoslu; nomainītas diagrammas krāsas; preču kārtošana pēc alfabēta; "
    "sakopti stili; iztulkotas trukstosas etiketes",
    "et": "ostukorv viidud külgribale; graafiku värvid vahetatud; toodete sorteerimine tähestiku "
    "järgi; stiililehtede korrastamine; puuduvad sildid tolgitud",
    "sw": "hamisha kikapu hadi pembeni; rangi za chati zimebadilishwa; panga bidhaa kialfabeti; "
    "safisha mitindo; tafsiri lebo zinazokosekana",
    "sk": "košík presunutý do bočného panela; zmenené farby grafu; zoradenie výrobkov podľa abecedy; "
    "upratanie štýlov; preložené chýbajúce popisky",
    "uk": "переніс кошик на бічну панель; змінив кольори графіка; сортування товарів за абеткою; "
    "почистив стилі; переклав пропущені написи",
    "bg": "количката е преместена встрани; сменени цветовете на графиката; подреждане на продуктите "
    "по азбучен ред; почистване на стиловете; преведени липсващите етикети",
    "el": "μετακίνηση καλαθιού στο πλάι; αλλαγή χρωμάτων; αλφαβητική ταξινόμηση; καθάρισμα style.css; "
    "μετάφραση ετικετών",
    "ar": "نقل السلة إلى الشريط الجانبي; تغيير ألوان الرسم; ترتيب المنتجات أبجديا; تنظيف ملفات "
    "التنسيق; ترجمة التسميات الناقصة",
    "fa": "انتقال سبد خرید به نوار کناری; عوض کردن رنگ نمودار; مرتب‌سازی الفبایی کالاها; پاکسازی "
    "سبک‌ها; ترجمه برچسب‌های جامانده",
    "hi": "टोकरी को किनारे ले जाएँ; चार्ट के रंग बदले; उत्पादों को क्रम से लगाया; शैलियों की सफाई; छूटे हुए "
    "नामों का अनुवाद",
}

HELD_OUT = [
    (language, text)
    for language, texts in _MESSAGES.items()
    for text in texts.split("; ")
]
