"""Built-in lexicon for language detection without labelled training data.

Codes are ISO 639-1. Within a script, more widely written languages come first and win ties.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from cupel.plans.language.specimens import SAMPLE_TEXTS


@dataclass(frozen=True)
class Lexicon:
    """Default language per script, and distinctive letters, words and sample text per language."""

    scripts: Mapping[str, str]
    letters: Mapping[str, str]
    words: Mapping[str, str]
    specimens: Mapping[str, str] = field(default_factory=dict)

    @property
    def languages(self) -> list[str]:
        """All supported language codes, in tie-breaking order."""
        return list(dict.fromkeys([*self.words, *self.letters, *self.scripts.values()]))


# Most likely language for each Unicode script. The first entry that matches a text is used, so
# kana and hangul are listed before the Han ideographs they are mixed with.
_SCRIPTS = {
    "Hiragana": "ja",
    "Katakana": "ja",
    "Hangul": "ko",
    "Han": "zh",
    "Cyrillic": "ru",
    "Arabic": "ar",
    "Devanagari": "hi",
    "Hebrew": "he",
    "Thai": "th",
    "Bengali": "bn",
    "Gujarati": "gu",
    "Gurmukhi": "pa",
    "Tamil": "ta",
    "Telugu": "te",
    "Kannada": "kn",
    "Malayalam": "ml",
    "Sinhala": "si",
    "Georgian": "ka",
    "Armenian": "hy",
    "Ethiopic": "am",
    "Khmer": "km",
    "Lao": "lo",
    "Myanmar": "my",
    "Greek": "el",
}

# Letters that distinguish a language from at least some others that use the same script.
_LETTERS = {
    "es": "áéíñóú",
    "pt": "àáâãçéêíóôõú",
    "fr": "àâçèéêëîïôùûœ",
    "de": "ßäöü",
    "it": "àèéìòù",
    "nl": "ëï",
    "pl": "óąćęłńśźż",
    "tr": "çöüğış",
    "vi": "àáâãêìíòóôùúăđơưạảấầậắặẻếềểệỉịọỏốồổộớờởợụủứừửữự",
    "sv": "äåö",
    "cs": "áéíúýčďěňřšťůž",
    "ro": "âîăşţșț",
    "hu": "áéíóöúüőű",
    "da": "åæø",
    "no": "åæø",
    "fi": "äö",
    "ca": "àçèéíïòóú",
    "sk": "áäéíóôúýčďĺľňŕšťž",
    "hr": "ćčđšž",
    "sl": "čšž",
    "lt": "ąčėęįšūųž",
    "lv": "āčēģīķļņšūž",
    "et": "äõöü",
    "sq": "çë",
    "af": "êë",
    "cy": "âôŵŷ",
    "ru": "ёыэ",
    "uk": "єіїґ",
    "bg": "ъ",
    "sr": "ђјљњћџ",
    "mk": "ѓѕјљњќџ",
    "ar": "إةكي",
    "fa": "پچژکگی",
    "ur": "ٹپچڈڑکگںھہیے",
    "mr": "ळ",
}

# Each language's most common stop words, followed by words typical of commit messages.
_WORDS = {
    "en": """a after all an and are as at be before by for from if in into is it more no not now of
        on or some that the this to up was when with without
        add added branch bug change changed changes check clean commit create delete error file
        files fix fixed improve initial merge move new remove removed rename update updated use""",
    "es": """a al antes como con cuando de del desde después el en entre es esta este hay la las lo
        los más no o para pero por que se sin sobre su también un una y ya
        actualiza actualización agrega agregado añade archivo archivos arregla cambia cambios
        corrección corrige elimina error mejora nueva nuevo prueba pruebas""",
    "pt": """a antes ao as com como da das de depois do dos e em entre está foi há mais mas na nas
        não no nos o os ou para pela pelo por quando que se sem sobre também um uma
        adiciona adicionado ajuste alteração arquivo arquivos atualiza atualização correção corrige
        erro melhora nova novo remove teste testes""",
    "fr": """à après au aux avant avec ce cette comme d dans de des du en est et il l la le les mais
        ne ou par pas plus pour quand que qui sans sont sur un une
        ajout ajoute améliore correction corrige erreur fichier fichiers jour mise modification
        nouveau nouvelle suppression supprime""",
    "de": """als am an auch auf aus bei das dem den der des die ein eine einen für im in ist mit
        nach nicht noch oder ohne über um und vom von vor wenn wie wird zu zum zur
        aktualisiert änderungen angepasst behoben datei entfernt fehler geändert hinzugefügt
        neue""",
    "it": """a al alla anche che con da dei del della delle di dopo e è gli i il in la le lo ma nel
        nella non per più prima quando senza sono su sul un una
        aggiornamento aggiornato aggiunta aggiunto corretto correzione errore modifiche nuovo
        rimosso""",
    "nl": """aan als bij dat de die dit een en geen het in is maar met naar niet nog nu of om ook op
        te uit van voor wordt zijn zonder
        aangepast bestand bijgewerkt fout nieuwe opgelost toegevoegd verwijderd wijzigingen""",
    "pl": """a ale bez dla do i jak jest już lub na nie o od oraz po przez przy się to w z za że
        aktualizacja błąd dodanie dodano nowy plik poprawka poprawki usunięcie zmiana zmiany""",
    "tr": """ama artık bir bu çok da daha de değil gibi her için ile olan olarak önce sonra var ve
        veya yok
        değişiklik dosya düzeltildi düzenlendi eklendi güncellendi hata kaldırıldı silindi yapıldı
        yeni""",
    "id": """ada agar akan atau bisa dalam dan dari dengan di ini itu juga ke pada saat sudah tanpa
        tidak untuk yang
        baru berkas halaman hapus memperbaiki menambahkan perbaikan perubahan tambah ubah""",
    "vi": """các cho có của đã để được khi không là lại một này những trên trong từ và vào với
        cập đổi lỗi mới nhật sửa thay thêm xóa""",
    "sv": """är att av de den det efter eller en ett för från har i inte kan med men när nu och om
        på som till utan vid
        ändrade ändringar bort fel fil fixade lade lagt ny nya tog uppdaterade""",
    "cs": """a ale bez do jako je jsou k když na nebo o od po podle při pro s se u v ve z za že
        aktualizace chyba chyby nový odstranění oprava přidání soubor úprava změna změny""",
    "ro": """a al ale care când cu dar de din după este fără în la mai nu o pe pentru sau să se și
        sunt un
        actualizare adăugare adăugat eroare fișier modificări nou reparat șters""",
    "hu": """a az azt csak de egy el előtt és ez ha hogy is már meg még nem nélkül után vagy van
        fájl frissítés hiba hozzáadása hozzáadva javítás javítása módosítás törlés új""",
    "da": """af at de den der det efter eller en er et for fra har hvis i ikke kan med men når nu og
        om på som til uden ved
        ændret ændringer fejl fil fjernet ny opdateret rettet tilføjet""",
    "no": """å av de den det eller en er et etter for fra har hvis i ikke kan med men nå når og om
        på som til uten ved
        endret endringer feil fikset fil fjernet lagt ny oppdatert""",
    "fi": """ei ennen että ilman ja jälkeen jos kanssa kun mutta myös nyt on ovat se sekä tai tämä
        korjattu korjaus lisätty muutettu muutoksia päivitetty poistettu tiedosto uusi virhe""",
    "ca": """a abans al als amb aquest d de del dels després el els en és i l la les més no per però
        quan que sense un una
        actualització afegeix afegit arreglat canvis eliminat fitxer millores nou""",
    "sk": """a ako ale alebo bez do je k keď na nie o od po podľa pre pri s sa sú v vo z za že
        aktualizácia chyba nový odstránenie oprava pridanie súbor úprava zmena zmeny""",
    "hr": """ako ali bez da do i ili iz je kada kao koji na nakon ne nije od prije s sa se su u za
        ažuriranje datoteka dodan dodano greška ispravak izmjene novi popravljen uklonjen""",
    "sl": """ali brez če da do in iz je ki ko kot na ne ni od pa po pred pri s se so tudi v z za
        datoteka dodan dodano napaka nov odstranjen popravek posodobitev spremembe""",
    "lt": """ant apie ar be bet dėl į iki ir iš kad kai kaip nuo po prie su tai yra
        atnaujinta failas klaida naujas pakeitimai pašalinta pataisyta pridėta""",
    "lv": """ar arī bet bez ir ja kad kā kas lai līdz nav no par pēc pie un uz vai
        atjaunots fails izmaiņas jauns kļūda labojumi noņemts pievienots""",
    "et": """aga ei enne et ilma ja jaoks ka kui mis ning nüüd on pärast see või
        eemaldatud fail lisatud muudatused muudetud parandatud uuendatud uus viga""",
    "sq": """dhe e edhe është i janë kur me më në nga një nuk ose pa pas për që së të
        gabim hequr ndryshime përditësim rregullim shtuar skedar""",
    "sw": """au baada bila cha hii ili kabla katika kwa kwenye la lakini na ni wa ya za
        faili hitilafu mabadiliko mpya ondoa ongeza rekebisha sasisha""",
    "tl": """ang at ay din hindi ito kapag kung lang mga mula na ng nang pa para sa wala yung
        bagong binago idinagdag inayos mali tinanggal""",
    "af": """aan as by dat die dit en het in is maar met na nie nog om ook op sonder te uit van vir
        word
        bygevoeg fout lêer nuwe opgedateer reggemaak verander verwyder""",
    "cy": """a ac am ar at dim gan gyda heb i mae mewn neu o wedi wrth y yn yr
        cywiro diweddaru ffeil gwall newid newydd tynnu ychwanegu""",
    "ru": """без в все для до если и из или к как когда на не но от по после при с теперь что это
        добавил добавлен изменения исправил исправлена новый обновил ошибка удалил файл""",
    "uk": """або але без в від для до з і із коли на не після при та тепер у це що як якщо
        видалено виправлено додав додано зміни новий оновлено помилка файл""",
    "bg": """ако без в във да до е за и или като когато към на не от по при с са се след със
        грешка добавен добавяне нов обновяване поправка премахнат промени файл""",
    "sr": """ако али без да до за и из или је када као који на након не није од са се су у
        грешка датотека додат додато измене исправка нови уклоњен""",
    "mk": """ако без во да до е за и или како кога кој на не од по се со ќе што
        грешка датотека додаден додадено измени нов отстранет поправка""",
    "ar": "إلى أن أو التي الذي بعد تم على عن عند في قبل لا مع من هذا إصلاح إضافة تحديث تعديل حذف",
    "fa": "از است این با برای بعد به تا در را شد شده که هم و یا یک اصلاح اضافه تغییر حذف رفع",
    "ur": "اور ایک بھی پر سے کا کو کی کے گیا لیے میں نہیں نے ہے ہیں یہ تبدیلی درست شامل",
    "hi": "एक और का कि किया की के को गया नहीं पर में यह लिए से है हैं जोड़ा ठीक बदलाव हटाया",
    "mr": "आणि आहे आहेत एक केला केली केले नाही मध्ये या व साठी हे काढले जोडले दुरुस्त बदल",
    "ne": "एक को गरियो गर्न छ छन् छैन पनि बाट मा यो र लागि थपियो परिवर्तन सच्याइयो हटाइयो",
}

WORLD_LANGUAGES = Lexicon(_SCRIPTS, _LETTERS, _WORDS, SAMPLE_TEXTS)
